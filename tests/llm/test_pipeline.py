"""The corpus pipeline on a small table that the test makes up."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    words = [f"word{i}" for i in range(3000)]
    text = lambda n=300: " ".join(rng.choice(words) for _ in range(n))
    item = text(40)
    plain = {i: f"Imprint of the site\n{text()}" for i in range(30)}
    rows = [(i, t, "en", "s", len(t)) for i, t in plain.items()]
    rows += [(90, plain[3], "en", "s", 1), (91, "Imprint of the site\n" + plain[4].split("\n")[1].upper(), "en", "s", 1), (92, "too short", "en", "s", 1), (93, None, None, None, None)]
    rows += [(94, f"{text(100)} {item} {text(100)}", "en", "s", 1), (95, "again and again " * 80, "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").selectExpr("*", "1 as fp", "2 as quality")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept, ids = docs, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
        kept.write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        ids.append({r.doc_id for r in kept.select("doc_id").collect()})
    assert ids[0] == ids[1] == {*plain, 90, 91, 94}
    assert ids[2] == {*plain, 94}
    assert ids[3] == set(plain)
    assert {r.text for r in kept.collect()} == {t.split("\n")[1] for t in plain.values()}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(plain)
