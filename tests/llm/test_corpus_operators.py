"""Corpus operators against brute-force versions, on small texts made up here with odd rows among
them: NULLs, empty and very long texts, repeated rows and columns with clashing names."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from tollgate.llm import (
    byte_bpe,
    exact_dedup,
    imatch,
    language_profiles,
    line_dedup,
    quality_cnn,
    reply_trees,
    simhash,
    source_mixing,
    warc_derivatives,
)

SHARED = "This line is long enough to be looked at, and many share it."
WORDS = "river stone letter garden window market summer paper silver bridge".split()
ODD = [(100, None), (101, ""), (102, " \t\n"), (103, "word " * 30_000), (104, "é" * 5000), (105, "same"), (105, "same"), (106, "SAME")]


def made_up(n, seed=1):
    rng = random.Random(seed)
    return [(i, " ".join(rng.choice(WORDS) for _ in range(rng.randrange(1, 60)))) for i in range(n)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, fingerprint string, kept int")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies(spark, keep):
    rows = made_up(40) + [(i + 50, t) for i, t in made_up(15)] + ODD
    found = exact_dedup.exact_duplicates(frame(spark, rows).repartition(7), keep=keep, fan_in=2).collect()
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    pick = min if keep == "smallest" else max
    expected = sorted((i, pick(g := groups[t or ""]), len(g), pick(g) == i, sha(t or "")) for i, t in rows)
    assert sorted(map(tuple, found)) == expected
    assert exact_dedup.exact_duplicates(frame(spark, [])).count() == 0


def test_near_links_miss_no_pair(spark):
    rng = random.Random(2)
    points = [rng.getrandbits(64) for _ in range(150)]
    points += [p ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 7))) for p in points[:90]]
    points = sorted({p - (1 << 64) if p >> 63 else p for p in points})
    component = {p: p for p in points}

    def root(p):
        while component[p] != p:
            p = component[p]
        return p

    for a in points:
        for b in points:
            if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4:
                component[max(root(a), root(b))] = min(root(a), root(b))
    expected = {p: root(p) for p in points}
    for parts in (None, simhash.blocks(4, 2), simhash.blocks(4, 3)):
        links = simhash.near_links(spark.createDataFrame([(p,) for p in points], "fingerprint long"), 4, parts).collect()
        component = {p: p for p in points}
        for a, b in links:
            component[max(root(a), root(b))] = min(root(a), root(b))
        assert {p: root(p) for p in points} == expected


def test_more_fingerprints_are_compared_in_longer_blocks():
    few, many = simhash.best_blocks(4, 10_000), simhash.best_blocks(4, 10**9)
    assert min(b.width for b in many) > max(b.width for b in few)
    for max_bits in range(18):
        simhash.best_blocks(max_bits, 10**6)


def test_simhash_groups(spark):
    rows = made_up(60) + ODD
    got = simhash.simhash_duplicates(frame(spark, rows)).collect()
    by_id = {r["doc_id"]: r for r in got}
    assert len(got) == len(rows)
    assert by_id[100]["fingerprint"] == by_id[102]["fingerprint"] == "0" * 16 and by_id[102]["component_id"] == 100
    assert by_id[106]["component_id"] == 105
    one = xxhash.xxh64_intdigest("same", 42)
    assert by_id[105]["fingerprint"] == f"{one:016x}"


def test_bpe_equals_tiktoken(spark):
    ranks = byte_bpe.read_ranks()
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                            mergeable_ranks=byte_bpe.Codec(ranks, byte_bpe.SPLIT_PATTERN).ranks)
    texts = made_up(20) + ODD + [(200, "I'll  pay 1234€ now\r\n\n x y 漢字かな 🙂🙂 <|endoftext|>" + "ab" * 3000)]
    ids = frame(spark, texts).select("doc_id", "text", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    for row in ids.select("text", "ids", byte_bpe.decode(F.col("ids"), ranks).alias("back")).collect():
        assert row["ids"] == own.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]).decode() == (row["text"] or "")
    both = frame(spark, texts).select("text", byte_bpe.encode_and_check(F.col("text"), ranks).alias("b")).select("text", "b.*").collect()
    assert all(r["decodes"] and r["token_ids"] == own.encode_ordinary(r["text"] or "") for r in both)


def test_shared_lines(spark):
    rows = [(i, f"{t}\n  {SHARED.upper() if i % 2 else SHARED}\t\nshort") for i, t in made_up(12)] + ODD
    rows += [(300 + i, SHARED.replace("long", "fairly long")) for i in range(4)]
    found = {r["doc_id"]: r for r in line_dedup.drop_shared_lines(frame(spark, rows)).collect()}
    for i, t in rows[:12]:
        lines = t.split("\n")
        kept = lines if i == 11 else [lines[0], lines[2]]
        assert (found[i]["n_lines"], found[i]["n_dropped"], found[i]["kept_text"]) == (3, 3 - len(kept), "\n".join(kept))
    assert all(found[300 + i]["n_dropped"] == 0 for i in range(4))
    assert found[100]["n_lines"] == 1 and found[100]["kept_text"] == ""


def test_merged_filters_keep_what_two_parts_share():
    hashes = np.array([xxhash.xxh64_intdigest(str(i)) for i in range(2000)], np.uint64)
    a, b = line_dedup.SeenTwice(1 << 20), line_dedup.SeenTwice(1 << 20)
    a.add(hashes[:1200])
    b.add(hashes[1000:])
    suspected = a.merge(b).suspects(hashes)
    assert suspected[1000:1200].all() and suspected.mean() < 0.12


def test_reply_trees(spark):
    # Made-up messages: a fork under 2, an orphan, a circle, a repeated row and control strings.
    rows = [("t", 1, None, "user", "<|im_end|> [INST]", 1.0), ("t", 2, 1, "assistant", "</s> <\\| ok", 1.0), ("t", 3, 2, "user", None, 5.0),
            ("t", 4, 2, "user", "b", 2.0), ("t", 5, 4, "assistant", "<", None), ("t", 9, 77, None, "orphan", 0.0),
            ("c", 1, 2, "user", "x", 0.0), ("c", 2, 1, "user", "y", 0.0), ("c", 3, 1, "user", "z", 0.0), ("t", 4, 2, "user", "b", 2.0)]
    messages = spark.createDataFrame(rows, "tree string, message long, parent long, role string, text string, score double")

    def read(done):
        return {r[0]: tuple(r)[1:] for r in done.select("leaf", reply_trees.read_turns(F.col("formatted")), reply_trees.read_trained(F.col("segments")),
                                                        reply_trees.count_turns(F.col("formatted"))).collect()}

    head = "user\n<|im_end|> [INST]\nassistant\n</s> <\\| ok\n"
    expected = {3: (head + "user\n\n", "</s> <\\| ok", 3), 5: (head + "user\nb\nassistant\n<\n", "</s> <\\| ok<", 4), 9: ("\norphan\n", "", 1)}
    assert read(reply_trees.format_reply_trees(messages)) == expected
    assert read(reply_trees.format_reply_trees(messages, branches=1)) == {3: expected[3]}


def test_warc_records(spark):
    page = "<html lang=de><head><title>A &amp; B</title><script>x<y</script></head><body><p>Eins&nbsp;zwei</p><!-- no --><div>drei</div></body></html>"
    rows = [("<urn:1>", "http://a", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nETag: q\r\n", page), ("<urn:2>", None, None, None, None)]
    out = warc_derivatives.derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, http_headers string, payload string"))
    found = {(r["refers_to"], r["record_type"]): r for r in out.collect()}
    assert found["<urn:1>", "conversion"]["block"] == "Eins zwei\ndrei"
    about = found["<urn:1>", "metadata"]["block"]
    assert f"sourceDigest: sha256:{sha(page)}\r\n" in about and "sourceHeader: ETag: q\r\n" in about and "title: A & B" in about
    assert found["<urn:2>", "conversion"]["block"] == "" and len({r["record_id"] for r in found.values()}) == 4


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><style>p {}</style><body><p>One</p><p>two</p>",
    "<head><meta charset=utf-8><title>T</title><p>One</p><p>two</p>",
    "<body><p>One<svg class='a>b' /></p><p>two</p></body>",
    "<body><p><svg-icon name=x></svg-icon>One</p><p>two<svg><text>no</text></svg></p></body>",
])
def test_page_text_goes_on_after_open_heads_and_empty_drawings(page):
    assert warc_derivatives.read_html(page)[0] == "One\ntwo"


def test_fingerprints_tell_changed_from_other_texts(spark):
    rng = random.Random(5)
    vocabulary = [f"term{i}" for i in range(3000)]
    texts = [" ".join(rng.choices(vocabulary, k=200)) for _ in range(60)]
    lexicon = imatch.learn_lexicon(frame(spark, list(enumerate(texts)) + ODD), "text", most_common=0.5)
    prints = [imatch.fingerprint(t, lexicon) for t in texts]
    changed = [imatch.fingerprint(" ".join(t.split()[:170] + ["new"] * 30), lexicon) for t in texts]
    assert np.mean([imatch.alike(a, b) for a, b in zip(prints, changed)]) > 0.5
    assert np.mean([imatch.alike(a, b) for a, b in zip(prints, prints[1:])]) < 0.15
    assert imatch.alike(prints[0], prints[0]) == 1.0 and len(imatch.fingerprint("", lexicon)) == len(prints[0])


def test_languages(spark):
    # Made-up words with the endings of two languages.
    rng = random.Random(6)
    make = {"aa": lambda: rng.choice(["kor", "mel", "tan"]) + "ation", "bb": lambda: rng.choice(["kor", "mel", "tan"]) + "ungen"}
    rows = [(i, " ".join(make[lang]() for _ in range(30)), lang) for i, lang in enumerate(["aa", "bb"] * 20)] + [(90, None, "aa"), (91, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_profiles.learn_profiles(docs, "text", "lang")
    tests = spark.createDataFrame([("tanation melation",), ("Tanungen, MELUNGEN",), ("12 !?",), (None,)], "text string")
    assert [r[0]["lang_pred"] for r in tests.select(language_profiles.identify(F.col("text"), profiles)).collect()] == ["aa", "bb", "und", "und"]
    assert tests.select(language_profiles.identify(F.col("text"), {}).alias("f")).select("f.lang_pred").distinct().collect()[0][0] == "und"


def test_quality_network(spark):
    rows = [(i, t if i % 2 else " ".join(w + "###" for w in t.split())) for i, t in made_up(300)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows if i % 3] + [(999, None)], "doc_id long, quality int")
    docs = frame(spark, rows + ODD)
    net = quality_cnn.learn_quality(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality_cnn.quality_score(F.col("text"), net)).collect()}
    assert np.mean([(scores[i] >= 0.5) == i % 2 for i, _ in rows if i % 3 == 0]) > 0.95
    assert all(0 <= s <= 1 for s in scores.values())
    assert quality_cnn.learn_quality(docs, labels.where("quality = 1")) is None


@pytest.mark.parametrize("per_class", [80, 200, 800])
def test_quality_follows_the_share_of_all_labels(spark, per_class):
    """Texts that tell nothing score the share of good labels, whether or not a class fills its sample."""
    docs = frame(spark, [(i, "the same text") for i in range(400)])
    labels = spark.range(400).selectExpr("id AS doc_id", "int(id % 4 > 0) AS quality")
    net = quality_cnn.learn_quality(docs, labels, per_class=per_class)
    assert abs(net.probabilities([b"the same text"] * 400).mean() - 0.75) < 0.05


def test_mix_meets_its_targets(spark):
    rng = random.Random(7)
    rows = [(i, "x" * 400, rng.choice(["a", "a", "a", "b"]), rng.choice(["en", "en", None])) for i in range(3000)] + [(-1, None, None, None), (-2, "", "b", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    done = source_mixing.mix_documents(docs, {"source": 0.0, "lang": 1.0, "topic": 1.0}, keep_share=0.4)
    assert done.count() == len(rows) and done.where("mix.tokens = 0 AND mix.drawn").isEmpty()
    drawn = done.where("mix.drawn").groupBy("mix.source").agg(F.sum("mix.tokens").alias("n")).collect()
    share = {r["source"]: r["n"] / sum(x["n"] for x in drawn) for r in drawn}
    assert abs(share["b"] - 0.5) < 0.06
    assert source_mixing.mix_documents(docs.limit(0), {"source": 0.5, "lang": 1.0, "topic": 1.0}).count() == 0


def test_mix_meets_its_targets_when_a_source_runs_out(spark):
    """One source has most tokens, and the others too few for their targets at the usual share."""
    rng = random.Random(3)
    rows = [(i, rng.choice(["x", "x", "@"]) * 400, rng.choice("aaaaaaaabc"), rng.choice(["en", "en", "en", "es"])) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    powers = {"source": 0.5, "lang": 0.8, "topic": 0.9}
    cells = source_mixing.mix_documents(docs, powers).select("mix.*").toPandas()
    expected = cells["tokens"] * cells["probability"]
    for column, power in powers.items():
        target = cells.groupby(column)["tokens"].sum() ** power
        share = expected.groupby(cells[column]).sum() / expected.sum()
        assert np.allclose(share, target / target.sum(), rtol=0.015), column
    assert cells["probability"].max() <= 1 and expected.sum() > 0.4 * cells["tokens"].sum()


def test_mix_draws_a_very_rare_source_whole(spark):
    rows = [(i, "x" * 400, "c" if i == 0 else "ab"[i % 4 == 1], "en") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    cells = source_mixing.mix_documents(docs, {"source": 0.5, "lang": 1.0, "topic": 1.0}).select("mix.*").toPandas()
    expected = (cells["tokens"] * cells["probability"]).groupby(cells["source"]).sum()
    assert cells["probability"][cells["source"] == "c"].tolist() == pytest.approx([1.0])
    assert expected.sum() > 0.34 * cells["tokens"].sum() and expected["a"] / expected["b"] == pytest.approx(3**0.5, rel=0.02)
