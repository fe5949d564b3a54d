"""Encoding, archives, shards, scores, leaks and pseudonyms on small rows, odd ones included."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardflow.llm import quality, toxicity
from wardflow.llm.bpe import BpeVocabulary, bpe_decode, bpe_encode
from wardflow.llm.decontamination import contaminated
from wardflow.llm.pseudonyms import pseudonymised
from wardflow.llm.resharding import min_cost_flow, reshard
from wardflow.llm.staging import new_folder
from wardflow.llm.warc import parse, read_archives, record, write_archives

DOCS = "doc_id long, text string"


def test_encoding_equals_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    theirs, ours = Tokenizer.from_file(path), BpeVocabulary(path)
    texts = ["", "Hello world's 2024!!", "aaaaaaaaa banana", "a<|endoftext|>B <|startoftext|>", "<|other", "ΟΔΟΣ Σ İstanbul ß ﬁ é",
             "日本語 🙂🙂  x y\x1cz", "x" * 5000, "don't WE'LL 'Twas", None]
    df = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("ids", bpe_encode("text", ours))
    for r in df.withColumn("back", bpe_decode("ids", ours)).collect():
        ids = theirs.encode(r.text or "", add_special_tokens=False).ids
        assert (r.ids, r.back) == (ids, theirs.decode(ids, skip_special_tokens=False)), r.text


def test_archives_round_trip(spark):
    pages = [(1, "http://a.example/ x", "<p>ä</p>"), (2, None, "<p>ä</p>"), (3, "http://b.example", None), (4, "u\r\nx", ""), (5, "v", "WARC/1.1\r\n\r\n" * 9)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    names = spark.createDataFrame(write_archives(df, new_folder(spark, "archives")).collect())
    got = {r.page_id: r for r in read_archives(names).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("response", None)}
    assert bytes(got[5].payload) == pages[4][2].encode() and got[2].payload_bytes == 9 and got[2].payload is None
    import zlib

    member = zlib.decompress(record(1, "u", b"abc", 1, "2026-01-01T00:00:00Z"), 31)
    with pytest.raises(ValueError, match="digest"):
        parse(member.replace(b"abc", b"abd"))


def test_cheapest_flow_and_shards(spark):
    assert min_cost_flow([5, 3], [4, 2, 2], [[0, 1, 1], [1, 0, 1]]) == [[4, 0, 1], [0, 2, 1]]
    rows = [(i, None if i % 50 == 0 else "x" * (i * 37 % 200)) for i in range(400)]
    out = reshard(spark.createDataFrame(rows, DOCS), F.col("doc_id") % 3, 5).collect()
    assert sorted((r.doc_id, r.text) for r in out) == rows
    own = {s: sorted(r.slot for r in out if r.shard == s) for s in range(5)}
    assert all(slots == list(range(len(slots))) for slots in own.values())
    sizes = [sum(16 + len(r.text or "") for r in out if r.shard == s) for s in range(5)]
    assert max(sizes) - min(sizes) <= 20


def test_unchanged_shards_stay_when_shards_become_fewer(spark):
    rows = [(0, "x" * 5000), (1, "y" * 5000), (2, "z")]
    out = reshard(spark.createDataFrame(rows, DOCS), F.col("doc_id"), 2).collect()
    assert sorted((r.doc_id, r.text, r.shard, r.slot) for r in out) == [(0, rows[0][1], 0, 0), (1, rows[1][1], 1, 0), (2, "z", 0, 1)]


def test_benchmark_items_are_found_in_long_documents(spark):
    item, filler = " ".join(f"q{i}" for i in range(40)), " ".join(f"f{i}" for i in range(30_000))
    part = " ".join(item.split()[:20])
    docs = [(1, f"{filler} {item.upper()} {filler}"), (2, filler), (3, f"x {part} y"), (4, None), (5, ""), (6, "tiny one")]
    items = [(7, item), (7, item), (8, None), (9, ""), (10, "tiny one"), (None, item)]
    got = contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 7), (1, None), (6, 10)}


def test_benchmark_items_are_found_whatever_their_case(spark):
    item = "Éléonore préfère été à Łódź où ÇA gèle déjà très tôt"
    docs = [(1, f"x {item.upper()} y"), (2, f"x {item.lower()} y"), (3, "x y")]
    got = contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in got) == [(1, 7, 1.0), (2, 7, 1.0)]


def test_short_benchmark_items_are_found_inside_documents(spark):
    docs = [(1, "what is the Capital of France today"), (2, "capital of a france"), (3, "no"), (4, "of France"), (5, None)]
    items = [(1, "capital of france"), (2, "NO"), (3, "what is the capital of france today")]
    got = contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 1), (3, 2), (1, 3)}
    assert contaminated(spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_phone_numbers_are_linked_whatever_their_form(spark):
    # The numbers are made up for the test.
    texts = ["call 415-555-0132 now", "call 4155550132 now", "call (415) 555-0132 now", "call +1 415 555 0132 now"]
    out = [re.sub(r"\D", "", r.text)[-10:] for r in pseudonymised(spark.createDataFrame(list(enumerate(texts)), DOCS), "k").collect()]
    assert len(set(out)) == 1 and out[0] != "4155550132"


def test_account_numbers_stay_valid(spark):
    # The account numbers are made up for the test.
    texts = ["pay DE89 3704 0044 0532 0130 00 soon", "pay DE89370400440532013000 soon", "pay GB82 WEST 1234 5698 7654 32 soon"]
    df = spark.createDataFrame([(i, t, ["kept"]) for i, t in enumerate(texts)], f"{DOCS}, __found array<string>")
    out = pseudonymised(df, "k").orderBy("doc_id").collect()
    numbers = [r.text[4:-5].replace(" ", "") for r in out]
    for number in numbers:
        assert int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1
    assert numbers[0] == numbers[1] != "DE89370400440532013000"
    assert re.fullmatch(r"pay GB\d\d WEST( \d{4}){3} \d\d soon", out[2].text) and out[0]["__found"] == ["kept"]


def test_pseudonyms_keep_format_and_links(spark):
    # All personal data here is made up for the test.
    texts = ["card 4539578763621486 and 4539578763621486", "call +1 (415) 555-0132 or 192.168.0.1", "born 1980-02-29, 31.12.1999", "mail a.b@c.example now", None, "no data 12"]
    out = [r.text for r in pseudonymised(spark.createDataFrame(list(enumerate(texts)), DOCS), "k", count_col="n").orderBy("doc_id").collect()]
    card, same = re.findall(r"\d{16}", out[0])
    digits = [int(d) for d in card[::-1]]
    assert card == same != "4539578763621486"
    assert sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4} or (\d{1,3}\.){3}\d{1,3}", out[1]) and "555-0132" not in out[1]
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d, \d\d\.\d\d\.\d{4}", out[2]) and "1980" not in out[2][:12]
    assert "a.b@c" not in out[3] and out[4:] == [None, "no data 12"]


def test_secrets_are_replaced_in_either_case(spark):
    # The tokens are made up for the test.
    tokens = ["9233A8EC" * 5, "9233a8ec" * 5]
    out = pseudonymised(spark.createDataFrame([(i, f'TOKEN = "{t}"') for i, t in enumerate(tokens)], DOCS), "k").collect()
    assert all(re.fullmatch('TOKEN = "<secret [0-9a-f]{12}>"', r.text) for r in out)


def test_secrets_of_letters_only_are_replaced(spark):
    # The keys are made up for the test.
    keys = ["AKIA" + "QWERTYUI" * 2, "ghp_" + "abcdXYZqwert" * 3, "abcdefab" * 4]
    out = pseudonymised(spark.createDataFrame([(i, f"key {k} end") for i, k in enumerate(keys)], DOCS), "k").collect()
    assert all(re.fullmatch("key <secret [0-9a-f]{12}> end", r.text) for r in out)


def test_permuted_digits_are_a_permutation(spark):
    from wardflow.llm.pseudonyms import permuted_digits

    df = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    assert df.select(permuted_digits(F.col("d"), "k", "t").alias("x")).distinct().count() == 1000


def test_scores_on_held_out_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    train, test = labels.where("doc_id % 4 <> 1"), docs.join(labels.where("doc_id % 4 = 1"), "doc_id")
    model = toxicity.train(docs, train)
    marked = test.select("toxic", (toxicity.toxicity("text", model) >= 0.3).cast("int").alias("marked")).groupBy("toxic", "marked").count()
    counts = {(r["toxic"], r["marked"]): r["count"] for r in marked.collect()}
    missed, blamed = counts.get((1, 0), 0), counts.get((0, 1), 0)
    assert missed <= 0.2 * (missed + counts[1, 1]) and blamed <= 0.005 * counts[0, 0], counts
    stats = docs.select("doc_id", quality.text_statistics("text").alias("stats")).join(train, "doc_id")
    good = quality.train(stats)
    bad = test.where((quality.quality(quality.text_statistics("text"), good) >= 0.3) != (F.col("quality") == 1)).count()
    n = test.count()
    assert missed + blamed <= 0.03 * n and bad <= 0.03 * n
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " ")], DOCS)
    assert odd.where(toxicity.toxicity("text", model).between(0, 0.3)).count() == 3
    assert odd.where(quality.quality(quality.text_statistics("text"), good).between(0, 1)).count() == 3


def test_the_grammar_reads_clauses():
    reader = toxicity.ClauseReader({"idiot": 3.0, "trot*": 2.0})
    assert reader.clause("you are an idiot").tolist() == [3, 3, 0, 0]
    assert reader.clause("he is not an idiot").tolist() == [3, 3, 3, 0]
    assert reader.clause("mia said idiot").tolist() == [3, 0, 0, 3]
    assert reader.clause("trottel").tolist() == [2, 0, 0, 0]


@pytest.mark.parametrize(
    ("text", "harm"),
    [
        ("i will kill you", [3, 3, 0, 0]),
        ("kill all of them", [3, 3, 0, 0]),
        ("ich werde dich töten", [3, 3, 0, 0]),
        ("i will never kill you", [3, 3, 3, 0]),
        ("she said he would kill them", [3, 3, 0, 3]),
        ("they kill time", [0, 0, 0, 0]),
        ("you kill the process", [0, 0, 0, 0]),
        ("kill you idiot", [6, 6, 0, 0]),
    ],
)
def test_threats_need_somebody_they_are_aimed_at(text, harm):
    reader = toxicity.ClauseReader(dict.fromkeys(["kill", "töten", "idiot"], 3.0))
    assert reader.clause(text).tolist() == harm
