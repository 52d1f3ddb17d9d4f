"""Text operators on small made-up documents, odd ones included, against plain versions."""

import base64
import hashlib
import json
import math
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitchlab.llm import (
    context_mixing,
    fingerprints,
    language_model,
    near_duplicates,
    packing,
    piece_codec,
    private_data,
    quality,
    repeated_passages,
    secret_scan,
)
from pitchlab.llm.tables import tokenizer_file

LONG = " ".join(f"word{k % 97} stands at place {k}." for k in range(900))
PASSAGE = "This passage of well over fifty bytes stands in more than one of the documents. "
# Made-up texts: null, empty, blank, repeated, very long, near copies, shared passages, other scripts.
TEXTS = [
    None, "", " \n\t ", "short", "short", LONG, LONG.replace("place 40.", "spot 40."), PASSAGE + "First end.",
    "Another start. " + PASSAGE, "漢字と😀 " * 30, "a" * 3000, None, "é" * 60, "\n\n".join(["line one", "line two"] * 9),
]
SCHEMA = "doc_id long, text string, lang string, source string, kind string, block int, found string, id long"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en" if k % 3 else None, f"s{k % 2}", "x", k, None, -k) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_covers_every_id_once(docs, nothing):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    ids = {k: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for k, t in enumerate(TEXTS)}
    windows, found = {}, {k: [] for k in ids}
    for piece in packing.pack_documents(docs, path).collect():
        held = [int.from_bytes(piece.ids[a : a + 4], "little") for a in range(0, len(piece.ids), 4)]
        assert len(held) == piece.length and piece.doc_tokens == len(ids[piece.doc_id])
        found[piece.doc_id].append((piece.start, held))
        windows.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    assert {k: sum((h for _, h in sorted(v)), []) for k, v in found.items()} == ids
    for pieces in windows.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 1024
    assert packing.pack_documents(nothing, path).count() == 0


def test_repeated_passages_go_from_later_documents_only(docs, nothing):
    seen, want = set(), {}
    for k, text in enumerate(TEXTS):
        data = (text or "").encode()
        starts = range(len(data) - 49)
        gone = {i for s in starts if data[s : s + 50] in seen for i in range(s, s + 50)}
        seen.update(data[s : s + 50] for s in starts)
        want[k] = bytes(b for i, b in enumerate(data) if i not in gone)
    found = repeated_passages.remove_repeated_passages(docs)
    assert {r.doc_id: bytes(r.kept) for r in found.collect()} == want
    assert found.columns == [*docs.columns, "kept", "removed"] and len(want[8]) < 20
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_repeated_passages_do_not_depend_on_the_order_of_rows(spark):
    import numpy as np
    import pyarrow as pa

    def in_any_order(batches):
        rows = pa.Table.from_batches(batches)
        yield from rows.take(np.random.default_rng().permutation(rows.num_rows)).combine_chunks().to_batches()

    # Made-up texts of many lengths, each with the passage; every read delivers them in another order.
    texts = [f"{k} " * k + PASSAGE + f"end {k}" for k in range(200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    reuse = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = repeated_passages.remove_repeated_passages(rows.mapInArrow(in_any_order, rows.schema)).collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
    seen = set()
    for row in sorted(found, key=lambda r: r.doc_id):
        data = texts[row.doc_id].encode()
        windows = [data[s : s + 50] for s in range(len(data) - 49)]
        gone = {i for s, w in enumerate(windows) if w in seen for i in range(s, s + 50)}
        seen.update(windows)
        assert bytes(row.kept) == bytes(b for i, b in enumerate(data) if i not in gone)


def test_near_copies_share_a_class(docs, nothing):
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    same = {1: 0, 2: 0, 11: 0, 4: 3, 6: 5}
    assert {k: v for k, v in found.items() if k != 2} == {k: same.get(k, k) for k in found if k != 2}
    assert near_duplicates.near_duplicate_classes(nothing).count() == 0


def test_no_near_copy_is_lost_in_a_family_of_similar_texts(spark):
    import random

    # Made-up texts on one template: strangers stay below the threshold, the two of a pair reach it.
    draw = random.Random(3)
    texts = []
    for pair in range(150):
        words = [f"t{k}" for k in range(400)]
        for k in draw.sample(range(0, 400, 5), 3):
            words[k] = f"p{pair}"
        for one in range(2):
            own = list(words)
            for k in draw.sample(range(0, 400, 5), 4):
                own[k] = f"o{pair}.{one}"
            texts.append(" ".join(own))
    runs = [{tuple(w[k : k + 5]) for k in range(396)} for w in map(str.split, texts)]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(runs[a] & runs[b])
            if common >= 0.8 * (len(runs[a]) + len(runs[b]) - common) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert len(set(root)) > 100
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(rows).collect()} == dict(enumerate(root))


def test_near_duplicates_hold_little_of_a_large_batch_at_once():
    texts = [" ".join(f"w{(k * 31 + j * j) % 9973}" for j in range(400)) for k in range(1500)]  # made up, 3 MB
    batch = pa.record_batch({"id": pa.array(range(len(texts))), "text": pa.array(texts)})
    for step in (near_duplicates._banded, near_duplicates._shingled):
        tracemalloc.start()
        assert sum(found.num_rows for found in step(iter([batch]))) == len(texts)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 50_000_000


def test_language_model_counts_words_as_stated(docs, nothing):
    scored = language_model.score_texts(docs, F.col("doc_id") % 2 == 0, "lang")
    split = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for t in TEXTS]
    known = {w for k, words in enumerate(split) if k % 2 == 0 for w in words}
    for row in scored.collect():
        assert row.n_tokens == len(split[row.doc_id]) and row.score < 0
        assert row.n_known == sum(w in known for w in split[row.doc_id])
        assert row.train_tokens == sum(len(w) for w in split[::2])
    assert language_model.score_texts(nothing, F.lit(True), "lang").count() == 0


def test_language_model_fits_its_weights_to_every_word(spark, monkeypatch):
    # Made-up texts of 50,000 words in all; every byte of them, and the end of each text, has eight bits to predict.
    texts = [" ".join(f"w{(k * 7 + j) % 501}" for j in range(500)) for k in range(100)]
    rows = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    seen, build = [], language_model.MixingModel.of

    def noted(counts, weights, sums):
        seen.append(sums[: len(sums) // 2].sum())
        return build(counts, weights, sums)

    monkeypatch.setattr(language_model.MixingModel, "of", noted)
    assert language_model.score_texts(rows, F.lit(True), "lang").count() == len(texts)
    assert seen == [8 * sum(len(t) + 1 for t in texts)]


def test_language_model_works_out_shared_word_beginnings_once():
    words, times = [b"stand", b"stands", b"still", b"s", b"stand!"], np.array([3, 1, 4, 1, 5])

    def parts(some):
        return np.frombuffer(b"".join(some), np.uint8), np.array([len(w) for w in some])

    begun = context_mixing.Beginnings.of(*parts(words))
    different = {(w + b" ")[: k + 1] for w in words for k in range(len(w) + 1)}
    assert len(begun.last) == len(different) < len(begun.step) and begun.seen(times).max() == times.sum()
    alone = sum(context_mixing.count_bits(*parts([w]), times[k : k + 1], 1) for k, w in enumerate(words))
    assert (context_mixing.count_bits(*parts(words), times, 1) == alone).all()


def test_fingerprints_read_back_the_differing_paragraphs(docs):
    parts = fingerprints.with_next_text(docs.withColumn("text", F.coalesce("text", F.lit("")))).select(
        "doc_id", *(fingerprints.paragraphs(F.col(c)).alias(c) for c in ("text", "next_text"))
    )
    rows = parts.withColumn("apart", fingerprints.differing(F.col("text"), F.col("next_text"))).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        following = TEXTS[(row.doc_id + 1) % len(TEXTS)] or ""
        assert len(row.next_text) == len(set(re.findall(fingerprints.PARAGRAPH, following)))
        assert row.apart == len(set(row.text) ^ set(row.next_text))


def test_private_data_is_replaced_alike_everywhere(spark, docs, nothing):
    # Invented people, addresses and numbers.
    texts = ["Ask Mr. John Doe, jo@doe.example.com, +1 (555) 010-9999.", "Mr Doe: jo@doe.example.com from 10.1.22.133.", "card 4111111111111111"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    first, second, card = (r.text for r in private_data.replace_private_data(rows, "key").orderBy("doc_id").collect())
    name, mail = re.fullmatch(r"Ask Mr\. \w+ (\w+), (\S+@\S+\.com), \+1 \(\d{3}\) \d{3}-\d{4}\.", first).groups()
    assert name != "Doe" and second.startswith(f"Mr {name}: {mail} from ") and re.search(r"\d\d\.\d\.\d\d\.\d{3}\.$", second)
    digits = [int(d) for d in card[5:]]
    assert sum(d if k % 2 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0
    kept = private_data.replace_private_data(docs, "key")
    assert {r.doc_id: r.text for r in kept.collect()} == dict(enumerate(TEXTS)) and kept.columns == [*docs.columns, "n_private"]
    assert private_data.replace_private_data(nothing, "key").count() == 0


def test_later_mentions_of_a_person_are_replaced_too(spark):
    # Invented people and numbers.
    texts = [
        "Mr. John Doe called. Doe left. John Doe returned with Doe's Doebel.", "Frau Dr. Weber and Prof. Ann Lee; Lee said no.",
        "Call 1-800-555-0100 now.", "Doe is no name here.",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.text for r in private_data.replace_private_data(rows, "key").orderBy("doc_id").collect()]
    given, family = re.match(r"Mr\. (\w+) (\w+) called", found[0]).groups()
    assert given != "John" and family != "Doe"
    assert found[0] == f"Mr. {given} {family} called. {family} left. {given} {family} returned with {family}'s Doebel."
    first, ann, lee = re.match(r"Frau Dr\. (\w+) and Prof\. (\w+) (\w+);", found[1]).groups()
    assert first != "Weber" and ann != "Ann" and lee != "Lee" and found[1].endswith(f"; {lee} said no.")
    assert re.fullmatch(r"Call 1-\d{3}-\d{3}-\d{4} now\.", found[2]) and found[2] != texts[2] and found[3] == texts[3]


def test_replacements_never_run_out(spark):
    # Invented values: more names than three syllables make, every one-digit address, and signs alone.
    names = [("family", "".join(chr(97 + k // 26**p % 26) for p in range(5)).title()) for k in range(100_000)]
    addresses = [("address", ".".join(f"{k:04}")) for k in range(10_000)]
    mails = [("email", f"{a}@{b}.example") for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"]
    rows = spark.createDataFrame(names + addresses + mails, "kind string, value string")
    found = private_data.distinct_replacements(rows, "key").collect()
    assert len({r.other for r in found}) == len(found) == 110_676 and not {r.other for r in found} & {r.value for r in found}
    signs = spark.createDataFrame([(1, "---@---.-- and a--@b.c0")], "doc_id long, text string")
    (row,) = private_data.replace_private_data(signs, "key").collect()
    assert re.fullmatch(r"---@---\.-- and [a-z]--@[a-z]\.c0", row.text) and row.n_private == 1


def test_very_long_white_space_is_packed(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    texts = [" " * 2_000_000, "\n" * 2_000_000 + "end"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = {0: b"", 1: b""}
    for piece in packing.pack_documents(rows, path).orderBy("doc_id", "start").collect():
        ids[piece.doc_id] += piece.ids
    for k, text in enumerate(texts):
        want = [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 0]
        assert ids[k] == b"".join(i.to_bytes(4, "little") for i in want)


def _element(tag: int, content: bytes) -> bytes:
    size = bytes([len(content)]) if len(content) < 128 else b"\x82" + len(content).to_bytes(2, "big")
    return bytes([tag]) + size + content


def test_encoded_secrets_are_confirmed_by_their_structure():
    # Made-up key and token with the structure of real ones.
    key = base64.b64encode(_element(0x30, b"".join(_element(2, bytes([k]) * 20) for k in range(9)))).decode()
    head, claims = (base64.urlsafe_b64encode(json.dumps(v).encode()).decode().rstrip("=") for v in ({"alg": "HS256"}, {"sub": "x"}))
    token = f"{head}.{claims}.c2ln"
    found = {(kind, detail) for _, _, kind, detail in secret_scan.secrets_in(f"é {key} and {token} or M{'A' * 80} eyJx.y.z")}
    assert found == {("key", "rsa"), ("jwt", "HS256")}
    assert secret_scan.secrets_in("secret:token:abcdefgh") == []
    assert secret_scan.secrets_in("Token = 'abcdef'") == [(0, 15, "assign", "")]


def test_keys_are_found_however_their_lines_are_written():
    # Made-up keys with the structure of real ones.
    key = base64.b64encode(_element(0x30, b"".join(_element(2, bytes([k]) * 20) for k in range(9)))).decode()
    lines = [key[k : k + 64] for k in range(0, len(key), 64)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    armoured = "\n".join([begin, *lines, end, ""])
    locked = "\n".join([begin, "Proc-Type: 4,ENCRYPTED", f"DEK-Info: AES-128-CBC,{'0F' * 16}", "", base64.b64encode(bytes(range(160))).decode(), end])
    quoted = " +\n".join(f'"{line}\\n"' for line in armoured.split("\n"))
    for text in (armoured, json.dumps({"private_key": armoured}), json.dumps(json.dumps([armoured])), quoted, locked, json.dumps(locked)):
        (start, stop, kind, _), *more = [s for s in secret_scan.secrets_in(text) if s[2] == "key"]
        assert not more and text[start:stop].startswith(begin) and text[start:stop].endswith(end)
    for line_break in ("\n", "\r\n", "\\n", "\n    "):
        text = line_break.join(["Key:", *lines, "Then text."])
        ((start, stop, _, detail),) = [s for s in secret_scan.secrets_in(text) if s[2] == "key"]
        assert detail == "rsa" and text[start:stop] == line_break.join(lines)
    assert secret_scan.secrets_in(f"{begin}\\nMIIB{'A' * 60}\\n{end}") == []


def test_pieces_are_those_of_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    plain = SentencePieceProcessor(model_file=path)
    coded = docs.select("doc_id", piece_codec.piece_ids("text", path).alias("ids")).withColumn("back", piece_codec.piece_text("ids", path))
    for row in coded.collect():
        ids = plain.encode(TEXTS[row.doc_id] or "")
        assert row.ids == ids and row.back == plain.decode(ids)
    both = piece_codec.round_trip(docs, path).collect()
    assert {r.doc_id: (r.ids, r.decoded) for r in both} == {r.doc_id: (r.ids, r.back) for r in coded.collect()}
    assert piece_codec.round_trip(docs.limit(0), path).count() == 0


def test_page_view_describes_the_layout(docs):
    rows = quality.with_views(docs).select("row.doc_id", "page_view").collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        signs, size = sum(not c.isalnum() and not c.isspace() for c in text), max(len(text), 1)
        shares = sum(map(str.isupper, text)) / size, signs / size, sum(map(str.isdecimal, text)) / size
        line = math.log1p(len(text) / (1 + text.count("\n")))
        assert row.page_view.toArray()[:5] == pytest.approx([math.log1p(len(text)), line, *shares])


def test_quality_learns_from_labels_and_keeps_unlabelled_tables(spark, nothing):
    # Made-up documents: good ones in sentences, bad ones full of signs.
    texts = [f"A calm line about the river number {k}." if k % 3 else f"BUY$$$ NOW!!! {k} ###" for k in range(240)]
    rows = spark.createDataFrame([(k, t, "en", "s") for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    labels = rows.where("doc_id % 2 = 0").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("good"))
    judged = quality.judge_documents(rows, labels).collect()
    assert sum((r.quality >= 0.5) == (r.doc_id % 3 != 0) for r in judged) >= 236
    assert quality.judge_documents(nothing, labels.limit(0)).count() == 0


def test_few_labels_in_a_large_table_are_all_used(spark):
    # Made-up documents, one in a hundred labelled.
    texts = [f"A calm line about the river number {k}." if k % 3 else f"BUY$$$ NOW!!! {k} ###" for k in range(4000)]
    rows = spark.createDataFrame([(k, t, "en", "s") for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    labels = rows.where("doc_id % 100 = 0").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("good"))
    judged = quality.judge_documents(rows, labels, sample=100, kept=["doc_id"])
    assert judged.columns == ["doc_id", "word_score", "page_score", "quality"]
    judged = judged.collect()
    assert len(judged) == 4000 and sum((r.quality >= 0.5) == (r.doc_id % 3 != 0) for r in judged) >= 3900


def test_quality_finds_single_bad_words_in_documents_it_has_not_seen(spark):
    rng = random.Random(4)
    # Made-up documents of random words; every fifth holds one word that marks it as bad.
    texts = []
    for k in range(1500):
        words = ["".join(rng.choices("abcdefgh", k=rng.choice((2, 2, 3)))) for _ in range(60)]
        texts.append(" ".join(words + [rng.choice(("vilex", "crudex", "nastyx"))] * (k % 5 == 0)))
    rows = [(k, t, "en", "s") for k, t in enumerate(texts)] + [(None, None, None, None), (2000, "calm " * 300_000, "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = docs.where("doc_id % 2 = 0").select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("good"))
    judged = quality.judge_documents(docs, labels).select("doc_id", "quality").collect()
    unseen = [r for r in judged if r.doc_id is not None and r.doc_id % 2]
    assert len(judged) == 1502 and all(0 <= r.quality <= 1 for r in judged)
    assert sum((r.quality >= 0.5) == (r.doc_id % 5 != 0) for r in unseen) >= 0.97 * len(unseen)


def test_nearest_vectors(spark):
    import numpy as np

    from pitchlab.llm.neighbours import nearest_neighbours

    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((400, 8))
    vectors[100:160] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), rows_per_partition=100).collect()
    hits = 0
    for query in range(0, 400, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(400), -np.round(scores, 9)))[:20]
        mine = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        assert [rank for rank, _ in mine] == list(range(1, 21))
        hits += len(set(best.tolist()) & {v for _, v in mine})
    assert hits >= 0.9 * 400
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_nearest_vectors_over_many_partitions(spark, monkeypatch):
    import numpy as np

    from pitchlab.llm import neighbours

    reaches = []
    measured = neighbours.needed_reach

    def noted(router, filed, trial, *rest):
        reach = measured(router, filed, trial, *rest)
        _, before = router.ranked(np.array(trial["vector"].to_pylist()))
        reaches.append(((before <= reach).sum(axis=1).mean(), before.shape[1]))
        return reach

    monkeypatch.setattr(neighbours, "SAMPLE", 2600)
    monkeypatch.setattr(neighbours, "needed_reach", noted)
    rng = np.random.default_rng(8)
    # Made-up vectors in loose groups, with one column whose name the operator uses itself.
    vectors = rng.standard_normal((40, 12))[rng.integers(0, 40, 6000)] + 0.6 * rng.standard_normal((6000, 12))
    table = spark.createDataFrame([(k, v.tolist(), "x") for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, part string")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), rows_per_partition=100).toPandas()
    mine = found.groupby("query_id").vec_id.agg(set)
    hits = 0
    for query in range(0, 6000, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(mine[query] & set(np.argsort(-scores)[:20].tolist()))
    [(searched, parts)] = reaches
    assert hits >= 0.9 * 300 * 20 and parts > 30 and searched < parts / 2


def test_digest_columns_follow_the_operators(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    for row in secret_scan.document_secrets(spark, folder).collect():
        spans = [f"{k}:{a}:{b}" for a, b, k, _ in secret_scan.secrets_in(texts[row.doc_id])]
        base = [s for s in spans if s.split(":")[0] in secret_scan.PATTERN_KINDS]
        assert row.spans == ",".join(spans) and row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
