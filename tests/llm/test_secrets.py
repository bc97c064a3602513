"""Secret spans against a plain scan with the patterns. All credentials are invented for the test."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from wagepulse.llm.queries import document_secrets
from wagepulse.llm.secrets import checksum, mask_secrets, secret_spans

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)


def plain(text):
    text = text or ""
    spans = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def test_matches_plain_scan(spark):
    rng = random.Random(9)
    parts = ["password", "PassWd", "secret", "ſecret", "token", "api_key", "APIKEY", "=", " : ", "'", '"', "abc", "İ", "é", " ",
             "AKIA", "AKIA" + "Q7" * 9, "0af3" * 7, "Zz+/9", "token=token=", "\n", "K"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(400))]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r["id"]: [tuple(s) for s in r["spans"]] for r in rows.select("id", secret_spans(F.col("text")).alias("spans")).collect()}
    assert got == {i: plain(text) for i, text in enumerate(texts)}


def test_issued_tokens_need_their_checksum(spark):
    body = "abcdefghijABCDEFGHIJ0123456789"
    good, bad = "ghp_" + body + checksum(body), "ghp_" + body + "000000"
    rows = spark.createDataFrame([(1, f"x {good} y", 99), (2, f"x {bad} y", 99), (3, None, None)], "doc_id long, text string, n_chars long")
    assert [tuple(r) for r in mask_secrets(rows).orderBy("doc_id").collect()] == [
        (1, "x [secret] y", 12), (2, f"x {bad} y", 44), (3, None, None)
    ]


def test_table_of_secrets_counts_each_kind(spark, tmp_path):
    text = f"token=abcdef1 {'0af3' * 7} password: hunter22 AKIA{'Q7' * 9}"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in document_secrets(spark, str(tmp_path)).collect()}
    joined = ",".join(":".join(map(str, span)) for span in plain(text))
    assert [found[1][c] for c in ("n_assign", "n_access", "n_hex", "spans")] == [2, 1, 1, joined]
    assert found[1]["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
    for empty in (2, 3):
        assert [found[empty][c] for c in ("n_assign", "n_access", "n_hex", "spans")] == [0, 0, 0, ""]
