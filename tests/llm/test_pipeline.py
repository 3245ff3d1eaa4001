"""The corpus pipeline, stage by stage, on rows that the test makes up."""

import random

import corpus_pipeline


def test_stages_take_effect_and_keep_columns(spark, tmp_path):
    draw = random.Random(1)

    def prose():
        return " ".join("".join(draw.choice("aeilnorst") for _ in range(draw.randint(2, 8))) for _ in range(80)).capitalize() + "."

    leak = "one two three four five six seven eight nine ten eleven twelve"
    texts = [prose() for _ in range(40)]
    texts += [texts[0], texts[1] + f" {leak} " + prose(), prose() + " mail ann@example.com", None, ""]
    texts += [prose().upper().replace(" ", "!! ") for _ in range(10)]
    rows = [(k, t, "en", "s", len(t or "")) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, int(k < 40), 0) for k in [*range(40), *range(45, 55)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        kept[name] = {r.doc_id: r for r in result.collect()}
        if name != "packing":
            assert result.columns == docs.columns
            assert all(r.n_chars == len(r.text) for r in kept[name].values() if r.text)
            docs = result
    assert set(range(43)) <= set(kept["quality"]) and not set(range(45, 55)) & set(kept["quality"])
    assert 40 not in kept["near-copies"] and {0, 41, 42} <= set(kept["near-copies"])
    assert "three four" not in kept["benchmark passages"][41].text
    assert "ann@example.com" not in kept["personal data"][42].text and "@" in kept["personal data"][42].text
    assert set(kept["packing"]) == set(kept["personal data"])
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(packed) == len(kept["packing"]) and all(len(r.ids) == 4 * r.length > 0 for r in packed)


def test_extra_columns_come_back_unchanged(spark, tmp_path):
    # Made-up documents whose further columns are named like those of labels and of intermediate steps.
    names = ["quality", "_found", "_spans", "quality_score", "score__", "later_id", "toxic", "items"]
    leak = "one two three four five six seven eight nine ten eleven"
    texts = [f"The {k} birds, {leak}, saw {'many trees and ' * k}a lake." for k in range(12)] + [None, "", "The same.", "The same."]
    docs = spark.createDataFrame([(k, t, *[f"{n}{k}" for n in names]) for k, t in enumerate(texts)],
                                 "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    docs = docs.union(docs.filter("doc_id = 1"))  # a repeated row
    spark.createDataFrame([(k, k % 2, 0) for k in range(12)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    empty = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
        result = stage(spark, docs, str(tmp_path))
        if name != "packing":
            rows = result.collect()
            assert rows and result.columns == docs.columns
            assert all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)
