"""The whole way from raw documents to training sequences, over made-up documents with one case for each stage."""

from __future__ import annotations

import base64
import os

import corpus_pipeline
from tests.llm.test_operators import _said


def _decoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        pieces = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    return lambda tokens: b"".join(pieces.get(t, b"\n") for t in tokens).decode()


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    insult, passage = " you utter nitwit", _said(50, 12)  # a made-up insult and test item
    texts = {i: _said(i, 60) + (insult if i % 2 else "") for i in range(100, 400)}
    planted = {1000: _said(7, 90), 1002: _said(7, 90), 1004: f"{_said(8, 40)} {passage} {_said(9, 40)}", 1006: f"{_said(10, 40)} write to someone@example.com", 1008: None}
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in (texts | planted).items()], "doc_id long, text string, lang string, source string, n_chars int")
    labels = spark.createDataFrame([(i, 1, i % 2) for i in texts], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, passage)], "item_id int, text string")
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", items)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")

    sequences = corpus_pipeline.run(spark, str(tmp_path))
    decode, found = _decoder(), {}
    for row in sequences.collect():
        at = 0
        for part in row.parts:
            found[part.doc_id] = found.get(part.doc_id, "") + decode(row.tokens[at : at + part.n_tokens - 1])
            at += part.n_tokens
    assert set(found) == {i for i in texts if i % 2 == 0} | {1000, 1004, 1006, 1008}
    assert found[1004] == f"{_said(8, 40)} {_said(9, 40)}" and found[1006] == f"{_said(10, 40)} write to [EMAIL]" and found[1008] == ""
    assert all(found[i] == texts[i] for i in texts if i % 2 == 0)
