"""The corpus pipeline end to end on a few made-up documents."""

from __future__ import annotations

import corpus_pipeline


def prose(n, salt):
    return " ".join(f"{salt}{i}" for i in range(n))


def test_each_stage_takes_effect(spark, scratch):
    shared = prose(10, "a shared line ")
    question = prose(12, "question")
    texts = {1: prose(50, "clean"), 2: prose(50, "clean") + " end", 3: "too short", 4: None, 5: f"{question} {prose(50, 'own')}"}
    texts |= {i: f"{shared}\n{prose(40, f'doc{i}x')}" for i in range(10, 16)}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert sorted(found) == [1, *range(10, 16)]
    assert [i for i in range(10, 16) if shared in found[i].text] == [15]
    assert all(r.pieces and r.n_chars == len(r.text) for r in found.values())


COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, key string, keep string, n_lines string"


def odd_documents(spark):
    """Made-up documents with null and repeated ids and with columns named like those of the operators."""
    shared = prose(10, "a shared line ")
    texts = [(None, prose(40, "nameless")), (None, prose(40, "other")), (5, prose(40, "one")), (5, prose(40, "two"))]
    texts += [(5, prose(40, "one"))] * 3  # repeated rows
    texts += [(i, f"{shared}\n{prose(40, f'own{i}x')}") for i in (None, 20, 20, 21, 22, 23, 24)]
    texts += [(30, prose(60, "near")), (None, prose(60, "near") + " end"), (31, None), (32, "")]
    return spark.createDataFrame([(i, t, None, None, len(t or ""), "k", "x", "y") for i, t in texts], COLUMNS)


def test_stages_keep_rows_with_odd_ids_and_further_columns(spark, scratch):
    docs = odd_documents(spark)
    docs.limit(0).select("doc_id", "text").withColumnRenamed("doc_id", "item_id").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch).checkpoint()
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")], name
        assert docs.where("key = 'k' AND keep = 'x' AND n_lines = 'y'").count() == docs.count(), name
    found = sorted(((r.doc_id or 0, r.text.split()[-1]) for r in docs.collect()))
    assert found == sorted(
        [(0, "nameless39"), (0, "other39"), (5, "one39"), (5, "two39"), (0, "ownNonex39"), (20, "own20x39")]
        + [(i, f"own{i}x39") for i in (21, 22, 23, 24)] + [(30, "near59")]
    )


def test_no_documents(spark, scratch):
    docs = odd_documents(spark).limit(0)
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.selectExpr("'' item_id", "text").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_lines_common_on_a_host_leave_the_text(spark, scratch):
    rows = [(i, f"Read MORE \n{prose(30, f'doc{i}x')}\nlast", "en", "host", 1) for i in range(25)] + [(90, f"read more\n{prose(30, 'z')}", "en", "other", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: r for r in corpus_pipeline.quality(spark, docs, scratch).collect()}
    assert len(found) == 26
    assert found[3].text == prose(30, "doc3x") and found[3].n_chars == len(found[3].text)
    assert found[90].text == rows[-1][1]
