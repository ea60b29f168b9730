"""Tokenizer alignment, importance resampling and WARC archives on small rows,
against plain statements of their rules."""

from __future__ import annotations

import hashlib
import io
import math
import os
import re
from base64 import b32encode
from collections import Counter
from itertools import accumulate
from zlib import crc32

import pytest
import zstandard
from pyspark.sql import functions as F

from sahmflow.llm import importance, regular_sort, token_alignment, warc
from sahmflow.llm.importance import resample
from sahmflow.llm.token_alignment import align_corpus, measure_alignment
from sahmflow.llm.warc import read_archives, record_places, write_archives

DOCUMENTS = "doc_id long, text string, key string, times int, links string, rank int, score string"
TEXTS = [
    None, "", " ", "One two three", "One two three", "  a  b c ", "a ▁ b", "x\n \ny \t z", "é ö 中 文 x 🙂", "<|endoftext|> <s> it's 12th",
    "\x00 \x1c \x85y", "Repeat this " * 3000, "x" * 5000, *(f"item {i} of the list of items" for i in range(40)),
]


def _documents(spark, texts=TEXTS):
    """Rows with columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, text, "k", 7, "l", 0, "s") for i, text in enumerate(texts)], DOCUMENTS)


def _files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _both_tokens(text: str):
    """(ids, end bytes) of the whole text for both libraries, or None where they don't spell it."""
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(_files()[0]), sentencepiece.SentencePieceProcessor(model_file=_files()[1])
    first.encode_special_tokens = True
    whole = " " + text
    found = first.encode(whole, add_special_tokens=False)
    pieces = second.encode(text, out_type=str)
    spelled = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces]
    if b"".join(spelled) != whole.encode():
        return None
    # Each character of a byte-level token stands for one byte.
    return (found.ids, list(accumulate(map(len, found.tokens)))), (second.encode(text), list(accumulate(map(len, spelled))))


def test_alignment_equals_whole_texts_compared_by_the_libraries(spark):
    links, wanted, counts = {}, {}, Counter()
    for i, text in enumerate(TEXTS):
        both = _both_tokens(text) if text else None
        links[i] = []
        if both is None:
            wanted[i] = (0, 0, "")
            continue
        (first, ends), (second, other_ends) = both
        groups, at, other_at = [], 0, 0
        for end in sorted({*ends} & {*other_ends}):
            last, other_last = ends.index(end) + 1, other_ends.index(end) + 1
            groups.append("|".join(",".join(map(str, ids)) for ids in (first[at:last], second[other_at:other_last])))
            links[i].append((first[last - 1], second[other_last - 1]))
            at, other_at = last, other_last
        wanted[i] = (len(first), len(second), hashlib.sha256(";".join(groups).encode()).hexdigest())
        counts.update(links[i])
    most = {token: max(n for (_, other), n in counts.items() if other == token) for _, token in counts}
    rows = {row.doc_id: row for row in measure_alignment(_documents(spark), *_files()).collect()}
    assert len(rows) == len(TEXTS)
    for i, row in rows.items():
        assert (row.n_a, row.n_b, row.groups_sha256) == wanted[i], repr(TEXTS[i])[:40]
        assert row.n_groups == row.n_links == len(links[i])
        assert row.n_best == sum(counts[link] == most[link[1]] for link in links[i])
        assert row.count_sum == sum(counts[link] for link in links[i])


def _aligned(aligner, text):
    first, second, links, groups = aligner.align(text)
    return first, second, links.tolist(), groups


def test_forgetting_parts_changes_nothing(monkeypatch):
    models = tuple((open(name, "rb").read(), name) for name in _files())
    wanted = [_aligned(token_alignment.Aligner(models), text) for text in TEXTS if text]
    monkeypatch.setattr(token_alignment, "REMEMBERED", 3)
    monkeypatch.setattr(token_alignment, "BATCH_CHARS", 10)
    forgetful = token_alignment.Aligner(models)
    assert [_aligned(forgetful, text) for text in TEXTS if text] == wanted


def test_both_libraries_encode_a_byte_level_vocabulary_alike():
    model = open(_files()[0], "rb").read()
    parts = [part for text in TEXTS if text for part in text.split(" ")]
    fast, spelled = token_alignment._byte_level(model)
    changed = model.replace(b'"trim_offsets":true', b'"trim_offsets":false').replace(b'"trim_offsets": true', b'"trim_offsets": false')
    slow, same = token_alignment._byte_level(changed)
    assert changed != model and spelled == same and fast(parts) == slow(parts)


def test_a_text_is_aligned_once_and_counts_as_often_as_it_occurs(spark):
    alignment = align_corpus(_documents(spark, ["a b", "a b", "a b", None, ""]), *_files())
    assert [(row.times, row.n_a) for row in alignment.texts.collect()] == [(3, 2)]
    assert [row.n for row in alignment.pairs.collect()] == [3, 3]
    assert measure_alignment(_documents(spark, []), *_files()).count() == 0


def _plain_words(text: str | None) -> list[str]:
    lowered = "".join(char.lower() if char.isascii() else char for char in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.mark.parametrize("longest", [1, 3])
def test_features_of_a_text_in_pieces_are_those_of_the_whole(monkeypatch, longest):
    text = ("the Cat  sat, " * 9 + "w" * 50 + " É end").encode()

    def found():
        return Counter(bucket for _, part in importance._features(text, longest, 1000) for bucket in part.tolist())

    whole = found()
    monkeypatch.setattr(importance, "PIECE_BYTES", 16)
    assert found() == whole and whole.total() == sum(range(30 - longest, 30)) + longest


@pytest.mark.parametrize("longest", [1, 3])
def test_drawn_documents_equal_a_plain_sort(spark, longest):
    texts = [None, "", "É-é x_Y 9", "long " * 500, "w" * 100, *(f"the {i % 7} Cat sat-on {i % 3} mats! " * (1 + i % 5) for i in range(300))]
    target = ["The cat, the mats", None, "9 cats sat"]

    def features(text):
        words = _plain_words(text)
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return [crc32(run.encode()) % 100 for run in runs]

    s, t = (Counter(bucket for text in side for bucket in features(text)) for side in (texts, target))
    in_all, in_target = sum(s.values()) + 100, sum(t.values()) + 100
    gain = [math.floor(1000 * math.log((t[b] + 1) * in_all / ((s[b] + 1) * in_target))) for b in range(100)]
    wanted = {}
    for i, text in enumerate(texts):
        found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        drawn = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        wanted[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))), None]
    order = sorted((i for i, text in enumerate(texts) if len(_plain_words(text)) >= 5), key=lambda i: (-wanted[i][2], i))
    for rank, i in enumerate(order[: len(order) * 30 // 100], 1):
        wanted[i][3] = rank
    documents, benchmark = _documents(spark, texts), _documents(spark, target)
    rows = resample(documents, benchmark, percent=30, longest=longest, buckets=100, least_words=5).collect()
    assert {row.doc_id: [row.n_features, row.weight, row.score, row.rank] for row in rows} == wanted


def test_drawing_from_repeated_rows_and_empty_tables(spark):
    repeated = spark.createDataFrame([(5, "a b c")] * 500 + [(None, "a b c")] * 500, "doc_id long, text string")
    rows = resample(repeated, repeated.limit(0), percent=50, least_words=1).collect()
    assert sorted(row.rank for row in rows if row.rank) == list(range(1, 501)) and len(rows) == 1000
    assert resample(repeated.limit(0), repeated).count() == 0


def test_equal_rows_are_dealt_to_many_segments(spark):
    rows = spark.range(20_000).selectExpr("if(id < 15000, 7, id) AS a", "id")
    ranked = regular_sort.with_rank(rows, ["a"])
    found = sorted((row.rank, row.a) for row in ranked.collect())
    assert [rank for rank, _ in found] == list(range(1, 20_001)) and [a for _, a in found] == sorted(a for _, a in found)
    assert ranked.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 2 * 20_000 / 8 + 8


@pytest.mark.parametrize("least", [0, 6])
def test_archives_give_every_page_back(spark, scratch_dir, least):
    bodies = [None, "", "", "<p>é\r\n\r\nWARC/1.1</p>", "short", "short", "<p>same</p>", "<p>same</p>", "<p>same</p>", "\x00\x01"]
    bodies += [hashlib.sha512(str(i).encode()).hexdigest() * (i % 9) for i in range(200)]
    urls = [None, "http://a.example/x y%20z\r\nWARC-Type: no", *(f"http://é.example/{i}" for i in range(208))]
    pages = [(i, url, body, "x", 1) for i, (url, body) in enumerate(zip(urls, bodies, strict=True))]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, digest string, n_bytes int")
    folder = f"{scratch_dir}/archives"
    write_archives(table, folder, least_bytes=least, frame_bytes=2000, archive_bytes=3000)
    rows = {row.id: row for row in read_archives(spark, folder).collect()}
    last = {body or "": i for i, body in enumerate(bodies)}
    assert len(rows) == len(bodies)
    for i, body in enumerate(bodies):
        payload, row = (body or "").encode(), rows[i]
        first = last[body or ""] if len(payload) >= least else i
        assert (row.payload_bytes, row.payload_digest) == (len(payload), b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert (row.payload is None) if first != i else bytes(row.payload) == payload
    assert rows[0].url is None and rows[1].url == "http://a.example/x%20y%20z%0D%0AWARC-Type:%20no" and rows[5].url == urls[5]
    assert {row.id for row in read_archives(spark, folder, ids=[3, 77, -1]).collect()} == {3, 77}

    # Any decompressor reads the archives, and a record is found from its frame alone.
    places = {row.id: row for row in record_places(spark, folder).collect()}
    assert len(places) == len(bodies) and max(row.frame for row in places.values()) > 0
    content = {row.path: bytes(row.content) for row in spark.read.format("binaryFile").load(folder).collect()}
    place = places[150]
    with zstandard.ZstdDecompressor().stream_reader(io.BytesIO(content[place.path]), read_across_frames=True) as stream:
        assert stream.read().count(b"WARC-Record-ID") == sum(row.path == place.path for row in places.values())
    start, end = warc._frames(content[place.path])[place.frame]
    record = zstandard.decompress(content[place.path][start:end])[place.offset : place.offset + place.length]
    assert record.startswith(b"WARC/1.1\r\n") and b"<urn:page:150>" in record


def test_archives_of_pages_without_ids_and_of_no_pages(spark, scratch_dir):
    odd = spark.createDataFrame([(None, "u", "same"), (None, "u", "same"), (4, "u", "same"), (None, None, None)], "page_id long, url string, html string")
    write_archives(odd, f"{scratch_dir}/odd")
    found = read_archives(spark, f"{scratch_dir}/odd").collect()
    assert Counter((row.id, row.record_type, row.refers_to) for row in found) == Counter(
        {(None, "revisit", 4): 2, (4, "response", None): 1, (None, "response", None): 1}
    )
    write_archives(odd.limit(0), f"{scratch_dir}/none")
    assert read_archives(spark, f"{scratch_dir}/none").count() == 0
