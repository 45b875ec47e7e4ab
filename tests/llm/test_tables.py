"""The operators on small tables with odd rows, against brute force."""

import collections
import hashlib
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates, drop_poor_documents, mix_sources, row_key, run
from ctrkit.llm.blocked_names import blocked_names
from ctrkit.llm.byte_pairs import decode_documents, encode_documents
from ctrkit.llm.chat import format_turns, marked_turns
from ctrkit.llm.components import components
from ctrkit.llm.dedup import near_duplicates
from ctrkit.llm.licenses import license_report
from ctrkit.llm.merges import read_ranks
from ctrkit.llm.mixing import budgets, mix
from ctrkit.llm.quality import judge
from ctrkit.llm.syncmers import fingerprint, likeness, with_anchors
from ctrkit.llm.token_files import read_tokens, write_tokens
from ctrkit.llm.queries import SPLIT_PATTERN, encode_all_documents, encode_table, tokenizer_file
from ctrkit.llm.url_filters import build_cascade, judge_urls
from ctrkit.session import scratch_path

WORDS = [f"w{i * i % 97}x{i % 7}" for i in range(300)]
BASE = " ".join(WORDS)
# Made-up documents: copies, near copies, a null, empty, short and repetitive texts.
TEXTS = [BASE, BASE, BASE + " tail", " ".join(["head", *WORDS]), None, "", " \n", "one", "one", "a b a b a b a b",
         " ".join(reversed(WORDS)), "x\nx\n\nx\ny # $\n" + BASE, "word " * 900]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 5 == 4 else f"s{i % 3}", i, i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_words bigint, _id bigint")


def test_quality_counts(spark, docs):
    labels = spark.createDataFrame([(0, 1), (1, 1), (12, 0), (None, 1)], "doc_id bigint, quality int")
    for row in judge(docs, labels).collect():
        words = (TEXTS[row.doc_id] or "").split()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        counts = collections.Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(3)}
        lines = [line for line in (TEXTS[row.doc_id] or "").split("\n") if line.split()]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert judge(docs.limit(0), labels).count() == 0


def test_quality_counts_word_order(spark):
    """Two texts of the same words: the one in the trusted order scores higher."""
    docs = spark.createDataFrame([(0, "red apple " * 40), (1, "red " * 40 + "apple " * 40)], "doc_id int, text string")
    labels = spark.createDataFrame([(0, 1)], "doc_id int, quality int")
    scores = {row.doc_id: row.score for row in judge(docs, labels).collect()}
    assert scores[0] > scores[1]


def test_near_duplicates(docs):
    found = {row.doc_id: row for row in near_duplicates(docs).collect()}
    groups = {i: found[i].component_id for i in found}
    assert groups == {0: 0, 1: 0, 2: 0, 3: 0, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10, 11: 0, 12: 12}
    assert found[4].n_shingles == 0 and found[7].n_shingles == 1
    assert all(row.kept == (row.doc_id == row.component_id) for row in found.values())
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    other = spark.createDataFrame([(100, 101), (100, 101), (102, 100), (7, 7)], "a bigint, b bigint")
    labels = {row.node: row.label for row in components(chain.union(other)).collect()}
    assert labels == {**dict.fromkeys(range(40), 0), 100: 100, 101: 100, 102: 100}


def test_mix_targets(spark, docs):
    rows = mix(docs).collect()
    assert len(rows) == len(TEXTS)
    assert all(row.taken % max(row["size"], 1) == 0 and row.taken <= 3 * row["size"] for row in rows)
    assert sorted(rows) == sorted(mix(docs).collect())
    sources = spark.createDataFrame([("a", 10, 1.0), ("b", 100, 2.0), (None, 1, 3.0), ("c", 0, 1.0)],
                                    "source string, source_size bigint, weight double")
    targets = {row.source: row.target for row in budgets(sources).collect()}
    assert targets == pytest.approx({"a": 30.0, "b": 78.0, None: 3.0, "c": 0.0})
    assert mix(docs.limit(0)).count() == 0


def test_fingerprints(docs):
    df = with_anchors(docs.withColumn("edited", F.concat(F.lit("new words first "), "text")), "text", "a")
    rows = with_anchors(df, "edited", "b").select(
        "doc_id", fingerprint("a").alias("f"), likeness("a", "b").alias("near"), F.size("a").alias("n")).collect()
    found = {row.doc_id: row for row in rows}
    assert found[0].f == found[1].f != found[10].f and found[0].near > 0.9
    assert found[4].n == found[5].n == 0 and found[7].n == 1


def test_short_texts_have_fingerprints(spark):
    text = lambda name, i, n: " ".join(f"{name}{i}x{n}x{k}" for k in range(n))
    rows = spark.createDataFrame([(text("a", i, n), text("b", i, n)) for n in (6, 7, 8) for i in range(40)],
                                 "text string, other string")
    found = with_anchors(with_anchors(rows, "text", "a"), "other", "b").select(
        F.size("a").alias("n"), fingerprint("a").alias("f"), likeness("a", "b").alias("near")).collect()
    assert all(row.n and row.near == 0 for row in found) and len({row.f for row in found}) == len(found)


def test_cascade_is_exact(spark):
    universe = spark.range(3000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.where("key like '%7'")
    cascade = build_cascade(listed, universe)
    wrong = universe.where(cascade.has(F.col("key")) != F.col("key").like("%7"))
    assert wrong.count() == 0 and len(cascade.levels) > 1


def test_urls(spark):
    pages = spark.createDataFrame([
        (1, "http://A.Example.NET/en/x?q"), (2, "http://example.net"), (3, "x.net/"), (4, None), (5, "ftp://net/"),
        (5, "ftp://net/"), (6, "http://bad.org/"), (7, "http://notexample.com/de/")], "page_id bigint, url string")
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block")],
                                  "rule string, verdict string")
    names = spark.createDataFrame([("bad",)], "key string")
    found = sorted((r.page_id, r.host, r.rule or "", r.verdict) for r in judge_urls(pages, rules, names).collect())
    assert found == [(1, "a.example.net", "example.net/en/", "allow"), (2, "example.net", "", "allow"),
                     (3, "", "", "allow"), (4, "", "", "allow"), (5, "net", "net/", "block"), (5, "net", "net/", "block"),
                     (6, "bad.org", "", "block"), (7, "notexample.com", "", "allow")]


def test_listed_categories_of_hosts(spark):
    # Made-up hosts.
    blocked = ["best-casino-4u.com", "www.free-bets.org", "ads.shop.com", "m.ads-track.net", "xxx-tube.com",
               "buy.cheap-pills-now.com", "my-link-farm.info", "bet365.com"]
    allowed = ["essex-casinoroyale.org", "uploads.shop.com", "link.farm.org", "anti-spam.org", "pharmacy.edu", "-.com"]
    pages = spark.createDataFrame([(host, f"https://{host}/en/1") for host in blocked + allowed], "page_id string, url string")
    rules = spark.createDataFrame([("net/en/2", "block")], "rule string, verdict string")
    names = spark.createDataFrame([(name,) for name in blocked_names()], "key string")
    found = {row.page_id: row.verdict for row in judge_urls(pages, rules, names).collect()}
    assert found == {**dict.fromkeys(blocked, "block"), **dict.fromkeys(allowed, "allow")}


def test_templates_see_the_whole_conversation(spark):
    # Made-up turns.
    turns = [("user" if i % 2 == 0 else "assistant", f"text {i}") for i in range(70)]
    rows = spark.createDataFrame([(1, i, *turn) for i, turn in enumerate(turns)],
                                 "conv_id bigint, turn int, role string, text string")

    def numbered(turns):
        if turns[0][0] != "user":
            raise ValueError("a user speaks first")
        return "".join(f"[Round {i // 2 + 1}] {role}: {text}\n" for i, (role, text) in enumerate(turns))

    def first_text_last(turns):
        return "".join(text for _, text in turns) + (turns[0][1] if len(turns) > 40 else "")

    for render in (numbered, marked_turns):
        found = format_turns(rows, render).orderBy("place").collect()
        assert "".join(row.span for row in found) == render(turns)
        assert [row.span[row.begin:row.stop] for row in found] == [text for _, text in turns]
    found = format_turns(rows, first_text_last).where("rewrites").orderBy("place").collect()
    assert [row.place for row in found] == list(range(42, 71))


def test_pipeline_stages_keep_rows_without_id_and_repeated_rows(spark, tmp_path):
    # Made-up documents: one without an id, one that stands three times; columns with the stages' own names.
    other = " ".join(f"y{i}" for i in range(200))
    rows = [(None, BASE, "a", "mine", 1, None), *[(7, other, "b", "mine", 2, 3)] * 3, (8, other + " end", "b", "", 2, 3)]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, source string, _row string, _times int, _copy int")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = lambda stage: collections.Counter(map(tuple, stage(spark, docs, str(tmp_path)).collect()))
    assert found(drop_poor_documents) == collections.Counter(rows)
    assert found(drop_near_duplicates) == collections.Counter([rows[0], rows[1]])
    keyed = docs.select(row_key(docs).alias("_id"), "text", "source")
    taken = sum(row.taken // row["size"] for row in mix(keyed, id_col="_id").collect())
    mixed = found(mix_sources)
    assert sum(mixed.values()) == taken and mixed[rows[0]] > 0


def test_pipeline_delivers_ids_that_decode_to_the_texts(spark, docs, tmp_path):
    docs.drop("n_words", "_id").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = run(spark, str(tmp_path)).collect()
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as lines:
        tokens = {rank: token for token, rank in read_ranks(lines).items()}
    assert {row.doc_id for row in rows} == {0, 10}
    for row in rows:
        assert b"".join(map(tokens.__getitem__, row.ids)).decode() == TEXTS[row.doc_id]
        assert row.decoded_sha256 == hashlib.sha256(TEXTS[row.doc_id].encode()).hexdigest()


def test_token_files(spark, docs):
    path = scratch_path(spark, "test-tokens")
    write_tokens(docs, tokenizer_file("byte_bpe_50k.json"), path, 2)
    rows = sorted(read_tokens(spark, path).collect())
    assert [row.doc_id for row in rows] == list(range(len(TEXTS)))
    assert [row.start for row in rows] == [sum(len(r.ids) // 4 for r in rows[:i]) for i in range(len(rows))]
    assert bytes(rows[4].ids) == b"\x02\0\0\0"


def test_licences_and_encoding_keep_every_row(docs):
    report = license_report(docs).collect()
    assert [len(re.findall("[0-9a-z]+", TEXTS[r.doc_id] or "")) for r in report] == [r.n_words for r in report]
    assert encode_table(docs).where("decoded_sha256 is null").count() == 0
    assert encode_table(docs.limit(0)).count() == 0


def test_encoding_equals_the_library_and_decodes(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    ranks, folder = tokenizer_file("byte_bpe_50k.tiktoken"), str(tmp_path)
    with open(ranks, "rb") as lines:
        library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(lines), special_tokens={})
    for row in encode_all_documents(spark, folder).collect():
        text = TEXTS[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    encoded = encode_documents(docs, ranks, SPLIT_PATTERN)
    assert {row.doc_id: row.text for row in decode_documents(encoded, ranks).collect()} == {
        i: text or "" for i, text in enumerate(TEXTS)}
