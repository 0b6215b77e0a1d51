"""Every operator keeps the columns it doesn't make, whatever their names."""

import pytest

from sevlab.llm import decontaminate, licenses, line_dedup, passages, personal_data, pieces, quality, secret_scan, simhash, url_filter

NAMES = ["_id", "_marks", "marks_id", "shared", "_seed", "seed", "simhash", "row", "_row", "_features", "others", "_found", "_host", "words", "html.size", "c0", "c7"]
WORK = {
    "passages": lambda docs: passages.remove_repeated_passages(docs),
    "near duplicates": lambda docs: simhash.keep_one_of_each_group(docs),
    "contamination": lambda docs: decontaminate.find_contamination(docs, docs.selectExpr("doc_id as item_id", "text")),
    "quality": lambda docs: quality.judge_quality(docs),
    "addresses": lambda docs: url_filter.judge_urls(docs, [url_filter.UrlRule("block", "net")], url_column="text", html_column="text"),
    "secrets": lambda docs: secret_scan.find_secrets(docs),
    "pieces": lambda docs: pieces.encode_texts(docs, pieces.model_bytes()),
    "lines": lambda docs: line_dedup.drop_shared_lines(docs, 2),
    "licences": lambda docs: licenses.find_licenses(docs),
    "personal data": lambda docs: personal_data.find_personal_data(docs),
}


@pytest.mark.parametrize("name", WORK)
def test_other_columns_pass_through(spark, name):
    schema = "doc_id bigint, text string, " + ", ".join(f"`{c}` int" for c in NAMES)
    rows = [(i, text, *range(i, i + len(NAMES))) for i, text in enumerate(["one text", "another\nline", None])]
    out = WORK[name](spark.createDataFrame(rows, schema))
    kept = out.select("doc_id", *[f"`{c}`" for c in NAMES]).collect()
    assert sorted(map(tuple, kept)) == [(i, *range(i, i + len(NAMES))) for i in range(3)]
    assert WORK[name](spark.createDataFrame([], schema)).collect() == []
