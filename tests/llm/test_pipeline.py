import random
from pathlib import Path

import corpus_pipeline
from sevlab.llm import pieces
from sevlab.session import checkpoint_base


def prose(seed, n=90):
    pick = random.Random(seed)
    return " ".join(pick.choice(["the", "of", "and", "to"]) + " " + "".join(pick.choices("abcdefghij", k=6)) for _ in range(n))


def test_each_stage_takes_effect(spark, tmp_path):
    clean = {n: prose(n) for n in range(1, 13)}
    texts = {n: f"Home | About\n{text}" for n, text in clean.items()}  # the menu stands in twelve documents
    texts |= {20: "click ### here", 21: None, 22: texts[3], 23: texts[4] + " end", 24: prose(24)}
    docs = spark.createDataFrame([(n, t, "en", "web", len(t or "")) for n, t in texts.items()], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    item = " ".join(texts[24].split()[40:80])
    spark.createDataFrame([(7, item), (8, None)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    out = corpus_pipeline.run(spark, str(tmp_path))
    decoded = pieces.decode_pieces(out, pieces.model_bytes())
    assert {r.doc_id: r.text for r in decoded.collect()} == clean
    assert {r.doc_id: r.n_chars for r in out.collect()} == {n: len(t) for n, t in clean.items()}


def test_leaves_only_its_result_behind(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("one", lambda spark, docs, folder: docs), ("two", lambda spark, docs, folder: docs)])
    spark.range(3).write.parquet(f"{tmp_path}/documents.parquet")
    folder = Path(checkpoint_base(spark).removeprefix("file:")) / "sevlab-scratch"
    before = {*folder.glob("*")}
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 3
    assert len({*folder.glob("*")} - before) == 1
