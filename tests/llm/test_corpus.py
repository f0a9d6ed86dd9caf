"""Corpus operators against brute force on small texts made up for the tests."""

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from revlens.llm import contamination, language, lines, mixing, passages, personal, quality, simhash, toxicity
from revlens.llm.links import components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string"


def table(spark, texts, lang="en", source="web"):
    """Documents with a further column whose name the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, source, "extra") for i, t in enumerate(texts)], SCHEMA)


def prose(seed, count, vocabulary=300):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


@pytest.fixture(scope="module")
def copied_texts():
    """Shared passages in new surroundings, copies, repeats within a text, and odd texts."""
    shared = prose(0, 70)
    texts = [" ".join(prose(i, 30) + shared + prose(i + 100, 30)) for i in range(1, 12)]
    texts += [texts[0], texts[1] + " é end", " ".join(shared * 3), " ".join(shared[:49]), "x" * 700, "é" * 300]
    return [*texts, None, "", " \n ", "one"]


def kept_words(texts, size=50):
    seen, out = set(), []
    for text in texts:
        words = (text or "").encode().split()
        runs = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        gone = {j for i, run in enumerate(runs) if run in seen for j in range(i, i + size)}
        seen.update(runs)
        out.append(b" ".join(w for j, w in enumerate(words) if j not in gone))
    return out


def kept_bytes(texts, size=200):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    out = []
    for d in data:
        gone = {j for i in range(len(d) - size + 1) if count[d[i : i + size]] > 1 for j in range(i, i + size)}
        out.append(bytes(x for j, x in enumerate(d) if j not in gone))
    return out


@pytest.mark.parametrize("most", [1 << 16, 1])  # 1: every anchor is too crowded for a shard
def test_repeated_passages(spark, copied_texts, most):
    docs = table(spark, copied_texts)
    words = passages.Units(of_words=True, size=50, gram=10, most=most)
    found = {r.doc_id: bytes(r.kept) for r in passages.drop_repeated_passages(docs, words).collect()}
    assert [found[i] for i in range(len(copied_texts))] == kept_words(copied_texts)
    by_bytes = passages.Units(of_words=False, size=200, gram=20, most=most)
    found = {r.doc_id: bytes(r.kept) for r in passages.drop_repeated_bytes(docs, by_bytes).collect()}
    assert [found[i] for i in range(len(copied_texts))] == kept_bytes(copied_texts)


def test_passages_of_rows_stored_twice(spark):
    text = " ".join(prose(1, 90))
    once = table(spark, [text, text, None, ""])
    docs = once.union(once.where("doc_id != 1"))
    kept = lambda df: sorted((r.doc_id, bytes(r.kept).decode()) for r in df.collect())
    none = [(1, ""), (2, ""), (2, ""), (3, ""), (3, "")]
    assert kept(passages.drop_repeated_passages(docs)) == [(0, text), (0, text), *none]
    assert kept(passages.drop_repeated_bytes(docs)) == [(0, ""), (0, ""), *none]
    alone = once.where("doc_id = 0")
    assert kept(passages.drop_repeated_bytes(alone.union(alone))) == [(0, ""), (0, "")]


def test_repeated_lines(spark):
    texts = ["a\nb\nc\nd", "x\nb\n\nc\ny", "c\nd", "b", None, "", "q\nr\nq\nr", "c\nd\r"]
    kept = {r.doc_id: r.text for r in lines.drop_repeated_lines(table(spark, texts)).collect()}
    assert kept == {0: texts[0], 1: "x\ny", 2: "", 3: "b", 4: None, 5: "", 6: "q\nr", 7: "c\nd\r"}


def test_a_line_of_a_few_words_repeats_by_itself(spark):
    long, short = " ".join(prose(1, 50)), " ".join(prose(2, 49))
    texts = [f"a\n{long}\nb\n{short}\nc", f"d\n {long}\ne", f"f\n{long}\ng\n{short}\nh", long, short]
    texts += ["i\nall rights reserved\ntwo words\nj", "k\nall rights reserved\nl\ntwo words\nm"]
    docs = table(spark, texts).withColumn("repeated", F.lit("a column of its own"))
    kept = lines.drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    changed = {1: "d\ne", 2: "f\ng\nh", 3: "", 4: "", 6: "k\nl\ntwo words\nm"}
    assert {r.doc_id: r.text for r in kept.collect()} == {**dict(enumerate(texts)), **changed}


def test_repeats_go_on_into_partly_equal_lines(spark):
    a, b, c, d = (" ".join(prose(i, 30)) for i in range(4))
    long = " ".join(prose(5, 60))
    texts = [
        f"own start {a}\n{b}\n{c} own end",
        f"other {a}\n{b}\n\n{c}  another\tend\r",  # the lines around b differ at their far ends only
        f"{a} x\n{b}\ny {c}",  # they differ next to b
        f"{d}\n{b}\none two THREE",
        f"e\n{b}\none two four",  # two equal words are too few
        f"{long} f",
        f"g\n{long} h\ni {long}",
        f"own start {a}\n{b}\n{c}",  # equal but for the end of a line
    ]
    kept = {r.doc_id: r.text for r in lines.drop_repeated_lines(table(spark, texts)).collect()}
    changed = {1: "other\n\nanother\tend\r", 2: f"{a} x\ny {c}", 3: f"{d}\none two THREE", 4: "e\none two four"}
    assert kept == {**dict(enumerate(texts)), **changed, 6: f"g\nh\ni {long}", 7: ""}


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 102), (101, 102), (7, 7)]
    found = dict(components(spark.createDataFrame(chain, "a bigint, b bigint")).collect())
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100, 102: 100}


@pytest.mark.parametrize("tile", [2048, 2])  # 2: nearly every bit block is split into tiles
def test_close_fingerprints(spark, tile):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(30)]
    prints += [p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in prints[:15]] + [0, 7, 15]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.close_links(spark.createDataFrame(list(enumerate(signed)), "node bigint, fingerprint bigint"), tile=tile)
    found = dict(components(links).collect())
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    assert found == {i: g for i, g in enumerate(group) if g != i}


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_close_fingerprints_agree_in_two_blocks(radius):
    rng = random.Random(radius)
    masks = simhash.block_masks(radius)
    for _ in range(2000):
        differing = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(not differing & mask for mask in masks)


def test_fingerprint_bits_are_majorities():
    for text in ["One two THREE four", "a b", "word " * 70_000, "É é\u00a0x y z", "", None, " \n"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        bits = [2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)]
        assert simhash.fingerprint(text) == sum(1 << bit for bit in range(64) if bits[bit])


def test_near_duplicates_keep_one_of_each_group(spark):
    text = " ".join(prose(1, 400))
    texts = [text, text.upper(), text + " more", " ".join(prose(2, 400)), None, "", "two words"]
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(table(spark, texts)).collect()}
    assert groups[1] == 0 and groups[3] == 3 and groups[5] == groups[4] == 4
    kept = simhash.drop_near_duplicates(table(spark, texts))
    assert kept.columns == SCHEMA.replace(",", "").split()[::2]
    assert {r.doc_id for r in kept.collect()} == set(groups.values())


def test_benchmark_passages(spark):
    item = " ".join(prose(3, 40))
    changed = item.upper().replace(" ", ",  ", 9).replace("7", "8", 1)
    texts = [f"start {item} end", f"é {changed}", " ".join(prose(4, 300)), item[: len(item) // 2], None, ""]
    items = spark.createDataFrame([(1, item), (2, None), (3, "short"), (4, item)], "item_id bigint, text string")
    found = contamination.find_passages(table(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (0, 4), (1, 1), (1, 4)}
    exact = next(r for r in found if r.doc_id == 0)
    assert (exact.edits, texts[0].encode()[exact.first_byte : exact.end_byte].decode()) == (0, item)
    assert [r.doc_id for r in contamination.drop_contaminated(table(spark, texts), items).collect()] == [2, 3, 4, 5]


def test_benchmark_items_with_one_opening():
    """Thousands of made-up items share an instruction that documents quote, too."""
    opening = "read the question below and choose the one answer that fits it best "
    items = [opening + " ".join(prose(i, 30, 5000)) for i in range(3000)]
    texts = [f"{opening} {' '.join(prose(9000 + i, 80, 5000))}" for i in range(60)] + [f"so {items[7]} end", items[2500].upper()]
    tracemalloc.start()
    index = contamination.PassageIndex.of(list(range(len(items))), pa.array(items), 0.05)
    tracemalloc.reset_peak()
    before = tracemalloc.get_traced_memory()[0]
    found = contamination.passages_in(pa.array(texts), index, index.table())
    used = tracemalloc.get_traced_memory()[1] - before
    tracemalloc.stop()
    assert [x[:3] for x in found] == [(60, 7, 0), (61, 2500, 0)]
    assert used < 200 << 20


def test_mix_reaches_targets_and_repeats_the_words_it_names(spark):
    docs = table(spark, [" ".join(prose(i, 37 * i)) for i in range(40)], source="a")
    docs = docs.union(table(spark, [" ".join(prose(i, 50)) for i in range(9)], source=None).withColumn("doc_id", F.col("doc_id") + 100))
    docs = docs.union(table(spark, [None, "", "few words"], source="b").withColumn("doc_id", F.col("doc_id") + 200)).cache()
    texts = {r.doc_id: (r.text or "").split() for r in docs.collect()}
    targets = {r.source: r for r in mixing.source_targets(mixing.source_sizes(docs)).collect()}
    assert targets["b"].target == 6 and targets[None].target == 3 * 450
    assert sum(t.target for t in targets.values()) == pytest.approx(sum(map(len, texts.values())))
    drawn = mixing.mix(docs, block_words=16).collect()
    taken, by_source = Counter(), Counter()
    for r in drawn:
        assert r.text.split() == texts[r.doc_id][r.first_word : r.first_word + r.n_words]
        taken[r.doc_id] += r.n_words
        by_source[r.source] += r.n_words
    assert all(n <= 3 * len(texts[i]) for i, n in taken.items())
    assert all(abs(by_source[s] - t.target) <= 16 for s, t in targets.items())
    assert sorted(drawn) == sorted(mixing.mix(docs, block_words=16).collect())


def test_permutation_visits_every_block_once(spark):
    for count in (1, 7, 1024, 5000):
        number = mixing.permuted(F.col("id"), F.lit(count), F.lit(3))
        assert spark.range(count).select(number.alias("n")).distinct().where(f"n between 0 and {count - 1}").count() == count


def test_quality_counts_and_limits(spark):
    texts = [" ".join(prose(i, 60, 10_000)) for i in range(60)]
    odd = ["a b c d e f a b c d e", "x#y é\n \nx#y é\nz", None, "", " ", " ".join(w + "$$$" for w in prose(70, 60, 10_000))]
    found = {r.doc_id: r for r in quality.judge_texts(table(spark, texts + odd), prior_texts=20).collect()}
    assert all(found[i].kept for i in range(60))
    repeated, marked, null, empty, blank, symbols = (found[60 + i] for i in range(6))
    assert (repeated.n_words, repeated.n_repeat_words, repeated.base_failed) == (11, 10, True)
    assert (marked.word_chars, marked.n_symbols, marked.n_lines, marked.n_dup_lines) == (9, 2, 3, 1)
    assert all(r.n_words == 0 and r.base_failed and not r.kept for r in (null, empty, blank))
    assert not symbols.base_failed and not symbols.kept


def test_one_more_text_hardly_moves_the_limits(spark):
    rows = [(i, prose(i, 50, 10_000), "big") for i in range(300)] + [(i, ["longword" * 3] * 50, "odd") for i in range(300, 521)]
    texts = [(i, " ".join(f"{w}{j}" for j, w in enumerate(ws)), "en", source) for i, ws, source in rows]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string, source string")
    most = []
    for count in (499, 500, 501, 521):  # around and beyond 200 texts of the odd source
        limits = quality.trait_limits(quality.text_counts(docs.where(f"doc_id < {count}")))
        most.append(limits.where("source = 'odd'").first().word_length_limits.most)
    assert max(most) - min(most) < 0.05 * most[0]


def test_quality_limits_on_repetition(spark):
    clean = [" ".join(prose(i, 100, 10_000)) for i in range(30)]
    words = prose(90, 88, 10_000)
    some = " ".join(words + words[:6])  # 12 of 94 words repeat, which the base rules allow
    line_twice = "\n".join(["one line", *clean[:3], "one line"])
    words = " ".join(words + words[:8])  # 16 of 96
    junk = ["again and again and so on " * 20] * 120  # most of the source
    found = {r.doc_id: r for r in quality.judge_texts(table(spark, [*clean, some, line_twice, words, *junk]), 20).collect()}
    assert all(found[i].kept for i in range(30))
    assert all(not found[i].base_failed and not found[i].kept for i in (30, 31, 32))
    assert all(found[33 + i].base_failed for i in range(120))


def test_languages(spark):
    sounds = {"one": "th er ing on the and", "two": "ñó ción que lla del", "three": "sch ung ein ß ich"}
    rng = random.Random(1)
    rows = [(i, "".join(rng.choice(sounds[lang].split()) + rng.choice(["", " "]) for _ in range(40)), lang) for i, lang in enumerate(list(sounds) * 40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    odd = spark.createDataFrame([(900, None, "one"), (901, "12 !", None), (902, "", None)], docs.schema)
    profiles = language.learn_languages(docs.where("doc_id < 60").union(odd))
    found = {r.doc_id: r for r in language.identify_languages(docs.union(odd), profiles).collect()}
    assert all(found[i].lang_pred == lang and 0 < found[i].score <= 1 for i, _, lang in rows)
    assert all((found[i].lang_pred, found[i].score) == ("und", 0) for i in (900, 901, 902))
    nothing = language.learn_languages(docs.where("false"))
    assert language.identify_languages(docs, nothing).where("lang_pred != 'und'").count() == 0


def test_languages_of_one_script_outside_latin(spark):
    letters = {"ru": "оеаинтсрвлкмдпуяы", "bg": "аеиотнрсвлпкдмзъщ", "zh": "的一是不了人我在有他", "ja": "のにはをたがでてとし"}
    rng = random.Random(6)
    words = {lang: ["".join(rng.choices(x, k=4)) for _ in range(40)] for lang, x in letters.items()}  # made up for the test
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i, lang in enumerate(list(letters) * 50)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = language.identify_languages(docs.where("doc_id >= 100"), language.learn_languages(docs.where("doc_id < 100")))
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {i: lang for i, _, lang in rows[100:]}


def test_toxicity(spark):
    bad = ["grumblefoot", "snotwaffle", "mudbrain"]  # insults made up for the test
    rng = random.Random(2)
    texts = [" ".join(prose(i, 50, 2000) + (rng.sample(bad, 2) if i % 5 == 0 else [])) for i in range(400)]
    docs = table(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(None, 1), (401, None)], "doc_id bigint, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    scores = dict(toxicity.score_toxicity(docs, model).collect())
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(400))
    assert scores[400] == scores[401] < 0.5
    assert toxicity.drop_toxic(docs, model).count() == 322
    unlabelled = toxicity.learn_toxicity(docs, labels.where("false"))
    assert toxicity.drop_toxic(docs, unlabelled).count() == 402


def test_every_insult_votes(spark):
    bad = [f"{chr(97 + i % 26)}{chr(97 + i // 26)}grumble" for i in range(600)]  # insults made up for the test
    rng = random.Random(3)
    texts = [" ".join(prose(i, 20, 500) + ([bad[i // 2 % 600], bad[(i // 2 + 1) % 600]] if i % 2 else [])) for i in range(9600)]
    docs = table(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    model = toxicity.learn_toxicity(docs, labels, max_labelled=1500)
    assert len(model.voters) >= 600
    new = table(spark, [" ".join(rng.sample(prose(5, 300, 500), 20) + [word]) for word in bad])
    assert toxicity.drop_toxic(new, model).count() == 0


def test_personal_data(spark):
    # Addresses and numbers made up for the test.
    texts = ["a@b.c%d@e.f 1.2.3.4.5 +1 (234) 567-89-01", "é 4111 1111 1111 1111, 300.1.1.1", None, "", "9" * 5000]
    found = personal.search(table(spark, texts)).select("doc_id", personal.listed("strict").alias("spans"))
    assert dict(found.collect()) == {
        0: "email:0:5,email:5:11,ip:12:19,phone:22:40",
        1: "card:2:21",
        **dict.fromkeys((2, 3, 4), ""),
    }
    assert personal.find_personal_data(table(spark, texts)).count() == 5


def test_thousands_of_addresses_in_one_text(spark):
    text = " ".join(f"10.{i // 65536}.{i // 256 % 256}.{i % 256}" for i in range(50_000))
    found = personal.search(table(spark, [text])).first()
    spans = [m.span() for m in re.finditer(r"\S+", text)]
    assert [(x.start, x.end) for x in found.strict if x.kind == 1] == spans
    last = [x for x in found.candidates if x.kind == 1][-1]
    start = spans[-1][0]
    assert (last.value, last.after) == (text[start:], "")
    assert last.before == text[spans[-2][0] - 1 : start]  # the match before and what surrounds it


def test_empty_table(spark):
    none = table(spark, ["x"]).where("false")
    items = spark.createDataFrame([(1, " ".join(prose(3, 40)))], "item_id bigint, text string")
    results = [
        passages.drop_repeated_passages(none),
        passages.drop_repeated_bytes(none),
        lines.drop_repeated_lines(none),
        simhash.near_duplicates(none),
        quality.judge_texts(none),
        personal.find_personal_data(none),
        contamination.find_passages(none, items),
        contamination.drop_contaminated(none, items.where("false")),
        mixing.mix(none),
    ]
    assert [r.count() for r in results] == [0] * len(results)
