"""The corpus jobs and the pipeline over a folder of small tables, against plain versions of their rules.

All texts, addresses and numbers are made up for the tests.
"""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from revlens.llm import jobs

from test_corpus import SCHEMA, kept_bytes, kept_words, prose, table

ODD = [
    None,
    "",
    " \n\t\n",
    "a",
    "a b c d e a b c d e a b c d e",
    "same line\n same line\nsame line\n\n\nsame line",
    "# | <a> & 100% $ * é 好\u00a0x\u2003y " * 4,
    "write to ann.lee@example.org or bob@mail.example.co.uk, not to x@y",
    "hosts 10.0.0.1, 10.0.0.256, 1.2.3.4.5 and 192.168.1.77; call +44 (0)20 7946-0958 or +1 23",
    "cards 4111 1111 1111 1111, 4111-1111-1111-1112 and 378282246310005.",
    " ".join(prose(7, 40_000)),
]


@pytest.fixture(scope="module")
def texts():
    shared = prose(0, 80)
    rng = random.Random(1)
    plain = [" ".join(prose(i, rng.randrange(5, 200)) + shared * (i % 4 == 0)) for i in range(1, 40)]
    return [*ODD, *plain, plain[3], plain[3]]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", [None, "b", "a", "c"][i % 4], "extra") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def by_id(df):
    return [r for _, r in sorted((r.doc_id, r) for r in df.collect())]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_digests_of_what_dedup_keeps(spark, folder, texts):
    for job, units, kept in (
        (jobs.passage_dedup, lambda x: len(x.split()), kept_words(texts)),
        (jobs.byte_dedup, len, kept_bytes(texts)),
    ):
        found = by_id(job(spark, folder))
        assert [r.kept_sha256 for r in found] == [sha256(x).hexdigest() for x in kept]
        sizes = [units((t or "").encode()) for t in texts]
        assert [(r[1], r.n_removed) for r in found] == [(n, n - units(k)) for n, k in zip(sizes, kept, strict=True)]
        assert any(r.n_removed for r in found)


def test_counts_behind_text_quality(spark, folder, texts):
    for text, r in zip(texts, by_id(jobs.text_quality(spark, folder)), strict=True):
        words = words_of(text)
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(runs)
        repeated = {j for i, run in enumerate(runs) if often[run] > 1 for j in range(i, i + 5)}
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (*counts, len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def luhn(number):
    digits = [int(x) for x in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_certain_personal_data(spark, folder, texts):
    size = lambda x: len(re.sub(r"\D", "", x))
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) < 256 for p in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 12 <= size(x) <= 19 and luhn(x)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= size(x) <= 15),
    }
    total = Counter()
    for text, r in zip(texts, by_id(jobs.personal_data(spark, folder)), strict=True):
        spans = []
        for order, (kind, (pattern, valid)) in enumerate(rules.items()):
            found = [m.span() for m in re.finditer(pattern, text or "") if valid(m[0])]
            assert r[f"n_{kind}"] == len(found)
            total[kind] += len(found)
            spans += [(start, order, f"{kind}:{start}:{end}") for start, end in found]
        listed = [x for _, _, x in sorted(spans)]
        assert r.base_sha256 == sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(","))
    assert all(total[kind] for kind in rules)


def test_source_mix_meets_its_targets(spark, folder, texts):
    found = by_id(jobs.source_mix(spark, folder))
    sizes = [len(words_of(t)) for t in texts]
    assert [r.size for r in found] == sizes
    source = lambda i: [None, "b", "a", "c"][i % 4]
    totals = {s: sum(n for i, n in enumerate(sizes) if source(i) == s) for s in ("a", "b", "c", None)}
    weights = dict(zip(totals, (1, 2, 3, 1), strict=True))
    targets, left = {}, float(sum(sizes))
    while True:  # full sources take three times their size, the others share the rest
        open_ = [s for s in totals if s not in targets]
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        full = [s for s in open_ if share[s] > 3 * totals[s]]
        if not full:
            targets |= share
            break
        targets |= {s: 3.0 * totals[s] for s in full}
        left -= sum(targets[s] for s in full)
    for i, r in enumerate(found):
        assert r.source_size == totals[source(i)] and r.target == pytest.approx(targets[source(i)])
        assert 0 <= r.taken <= 3 * r.size
    for s in totals:
        assert abs(sum(r.taken for i, r in enumerate(found) if source(i) == s) - targets[s]) <= 128


def test_pipeline(spark, tmp_path):
    clean = [" ".join(prose(i, 120, 5000)) for i in range(200)]
    toxic = [f"{x} you vile scumbag" for x in (" ".join(prose(i, 120, 5000)) for i in range(200, 260))]
    item = " ".join(prose(900, 60, 5000))
    docs = [*clean, *toxic, clean[0], f"{clean[1]} {item}", None, ""]
    table(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(200 <= i < 260)) for i in range(250)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = kept.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert ids >= set(range(200)) and not ids & {*range(200, 260), 261}
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in mixed.select("doc_id").distinct().collect()} == set(range(200))
