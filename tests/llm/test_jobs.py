"""What the corpus jobs return, against plain calculations over the same tables."""

import base64
import hashlib
import re
import time
import zlib
from collections import Counter

import duckdb
import pytest

from coverwise.llm import jobs, secret_scan
from tests.conftest import data_dir

# made-up secrets in shapes that a careless pattern would read over and over
HARD = ["eyJ", "eyJaaaaaaaaaaaa.", "eyJaaaaaaaaaaaa.eyJaaaaaaaaaaaa.-", "password ", "api_key'", "AKIA", "abcdef", "a" * 23 + "g",
        "-----BEGIN PRIVATE KEY-----", "-----BEGIN PRIVATE KEY-----a:b\n", "-----BEGIN ", "-", " "]


def table(name, columns, sf):
    return duckdb.sql(f"SELECT {columns} FROM read_parquet('{data_dir(sf)}/{name}.parquet')").fetchall()


@pytest.mark.parametrize("rule", secret_scan.RULES, ids=lambda r: r.kind)
def test_every_secret_rule_reads_hard_texts_in_linear_time(rule):
    pattern = re.compile(rule.pattern, re.ASCII | re.IGNORECASE if rule.any_case else re.ASCII)
    for part in HARD:
        begun = time.process_time()
        assert sum(1 for _ in pattern.finditer(part * (5_000_000 // len(part)))) >= 0
        assert time.process_time() - begun < 10, part


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_secrets_equal_a_plain_scan(spark, sf):
    rules = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
             "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    got = {r.doc_id: r for r in jobs.document_secrets(spark, data_dir(sf)).collect()}
    texts = table("documents", "doc_id, text", sf)
    assert len(got) == len(texts)
    for doc_id, text in texts:
        spans = sorted((m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, (pattern, group, least)) in enumerate(rules.items())
                       for m in re.finditer(pattern, text or "") if len(m[group]) >= least)
        row, kinds = got[doc_id], Counter(s.partition(":")[0] for *_, s in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert row.base_sha256 == hashlib.sha256(",".join(s for *_, s in spans).encode()).hexdigest()
        assert {s for *_, s in spans} <= set(row.spans.split(",")) | {""}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_source_mix_meets_its_targets(spark, sf):
    docs = {i: (source, len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))) for i, source, text in table("documents", "doc_id, source, text", sf)}
    size = Counter()
    for source, n in docs.values():
        size[source] += n
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(size, key=lambda s: (s is None, s or "")))}
    target, total = {}, float(sum(size.values()))
    while len(target) < len(size):
        free = [s for s in size if s not in target]
        unit = (total - sum(target.values())) / sum(weight[s] for s in free)
        full = [s for s in free if unit * weight[s] > 3 * size[s]]
        target |= {s: 3.0 * size[s] for s in full} or {s: unit * weight[s] for s in free}
    taken = Counter()
    for r in jobs.source_mix(spark, data_dir(sf)).collect():
        source, n = docs[r.doc_id]
        assert (r.size, r.source_size) == (n, size[source]) and r.target == pytest.approx(target[source]) and r.taken <= 3 * n
        taken[source] += r.taken
    largest = max(n for _, n in docs.values())
    assert all(abs(taken[s] - target[s]) <= largest for s in size)


def test_languages_are_told_from_other_documents(spark):
    rows = jobs.document_languages(spark, data_dir("sf0.01")).collect()
    known = dict(table("documents", "doc_id, lang", "sf0.01"))
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    judged = [r for r in rows if r.held_out and known[r.doc_id]]
    assert len(rows) == len(known) and sum(r.lang_pred == known[r.doc_id] for r in judged) >= 0.97 * len(judged)


def test_url_rules_and_archives_of_all_pages(spark):
    pages = {i: (url, (html or "").encode()) for i, url, html in table("pages", "page_id, url, html", "sf0.001")}
    verdicts = {r.page_id: r for r in jobs.url_verdicts(spark, data_dir("sf0.001")).collect()}
    for i, (url, _) in pages.items():
        host, path = re.match(r"[^/?#]*", (url or "").partition("://")[2])[0].lower(), ""
        path = re.match(r"[^?#]*", (url or "").partition("://")[2][len(host):])[0]
        fits = [(f"{h}{p}", v) for h, p, v in jobs.URL_RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        rule = max(fits, key=lambda r: len(r[0]), default=(None, verdicts[i].verdict))
        assert (verdicts[i].host, verdicts[i].path, verdicts[i].rule, verdicts[i].verdict) == (host, path, *rule)
    same = {}
    for i, (_, data) in pages.items():
        same[data] = max(i, same.get(data, i))
    for r in jobs.page_archives(spark, data_dir("sf0.001")).collect():
        data = pages[r.page_id][1]
        first = same[data]
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.error) == (
            len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), *(("response", None) if first == r.page_id else ("revisit", first)), None)
