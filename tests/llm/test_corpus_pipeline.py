"""All stages of the corpus pipeline on a small made-up corpus."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    draw = random.Random(6)
    words = ["".join(draw.choices("bcdfglmnprst", k=2)) + draw.choice("aeiou") + "".join(draw.choices("aeioulnrst", k=3)) for _ in range(500)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    banner = "this very line stands at the top of every page of the site"
    texts = {i: f"{banner}\n{prose(150)}\n{prose(60)}" for i in range(120)}
    for i in range(0, 40):
        texts[i] += " grumblefoot snarkwort you"  # a made-up insult marks the toxic documents
    texts[200] = " ".join(texts[100].split("\n")[1:])  # the same words in another line
    rows = [(i, t, "en", "abc"[i % 3], len(t)) for i, t in texts.items()] + [(300, None, None, None, None)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 40)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        kept[name] = docs.collect()
    ids = {name: {r["doc_id"] for r in found} for name, found in kept.items()}
    assert ids["toxicity"] == set(range(40, 120)) | {200, 300}
    assert sum((r["text"] or "").startswith(banner) for r in kept["line dedup"]) == 1
    assert len(ids["near duplicates"] & {100, 200}) == 1
    assert ids["packing"] == ids["source mixture"] <= ids["near duplicates"]
    assert sum(r["length"] for r in kept["packing"]) == sum(r["doc_tokens"] for r in kept["packing"] if r["start"] == 0)
    assert corpus_pipeline.run(spark, folder).count() == len(kept["packing"])
