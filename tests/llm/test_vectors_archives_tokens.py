"""Neighbour search, archive conversion and token counts, on rows made up here."""

import gzip
import io
import re

import numpy as np
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer, models

from starforge.llm.archives import convert_archives, name_revisited, parse_arc, parse_warc, read_arc, read_warc, sha1
from starforge.llm.token_counts import UnigramVocabulary, count_tokens, counter, load_vocabulary
from starforge.llm.vector_graph import nearest_neighbours
from starforge.session import scratch_path


def test_neighbours_reach_high_recall_and_exact_scores(spark):
    x = np.random.default_rng(1).normal(size=(1200, 16))
    x[100:400] = x[100]  # many equal vectors
    rows = [(n, v.tolist()) for n, v in enumerate(x)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0, None]), (2004, [3.0]), (None, [1.0] * 16)]
    frame = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, frame.filter("vec_id % 50 = 0"), shard_vectors=300).toPandas()
    hits = 0
    for query, part in found.sort_values("rank").groupby("query_id"):
        far = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        best = np.lexsort((np.arange(len(x)), far))[:10]
        hits += len(set(best) & set(part["vec_id"]))
        assert np.allclose(far[part["vec_id"]], part["score"]) and list(part["rank"]) == list(range(1, 11))
    assert set(found["query_id"]) == set(range(0, 1200, 50)) and hits >= 0.9 * 240


def _archive(version, records):
    names = {1: "URL IP-address Archive-date Content-type Archive-length", 2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    middle = " 200 - - 0 a.arc" if version == 2 else ""
    block = f"{version} 0 test\n{names[version]}\n".encode()
    out = f"filedesc://a.arc 0.0.0.0 20200102030405 text/plain{middle} {len(block)}\n".encode() + block + b"\n"
    for url, payload in records:
        body = b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n" + payload
        out += f"{url} 1.2.3.4 20200102030405 text/html{middle} {len(body)}\n".encode() + body + b"\n"
    return out


def test_both_archive_versions_survive_the_round_trip(spark, tmp_path):
    records = [("http://a/b c", b"one\r\n\r\nWARC/1.0\r\n"), ("http://b/", b""), ("http://c/", b"\xff\x00\n"), ("http://d/", b"\xff\x00\n")]
    for version in (1, 2):
        assert [(r["url"], r["payload"]) for r in parse_arc(io.BytesIO(_archive(version, records)))] == records
        (tmp_path / f"{version}.arc").write_bytes(_archive(version, records[version - 1 :]))
    out = scratch_path(spark, "test-warc")
    convert_archives(spark, str(tmp_path), out, min_bytes=1)
    before, after = read_arc(spark, str(tmp_path)).toPandas(), read_warc(spark, out).toPandas()
    assert len(before) == len(after) == 7
    merged = before.merge(after, on="record_id", suffixes=("", "_after"))
    assert (merged["url"] == merged["url_after"]).all() and (merged["payload_digest"] == merged["payload_digest_after"]).all()
    assert (merged["payload_bytes"] == merged["payload_bytes_after"]).all() and set(merged["date_after"]) == {"2020-01-02T03:04:05Z"}
    kept = merged[merged["record_type"] == "response"]
    assert (kept["payload"] == kept["payload_after"]).all() and (kept["payload_after"].map(sha1) == kept["payload_digest"]).all()
    assert sorted(kept["payload"]) == [b"", b"", b"one\r\n\r\nWARC/1.0\r\n", b"\xff\x00\n"]
    assert set(merged["refers_to"].dropna()) <= set(kept["record_id"])


def test_each_record_stands_by_itself_and_keeps_its_type(spark, tmp_path):
    # Made up for this test: the answer of a name server, a long page and its copy.
    answer, page = b"20200102030405\na.example. 300 IN A 192.0.2.7\n", b"HTTP/1.1 200 OK\r\n\r\n" + b"long " * 4_000_000
    blocks = [("dns:a.example", "text/dns", answer), ("http://a/", "text/html", page), ("http://b/", "text/html", page)]
    lines = [f"{url} 192.0.2.1 2020010203040{n} {kind} {len(block)}\n".encode() + block + b"\n" for n, (url, kind, block) in enumerate(blocks)]
    (tmp_path / "old.arc").write_bytes(b"".join(lines))
    out = tmp_path / "new"
    convert_archives(spark, str(tmp_path / "old.arc"), str(out))
    data = b"".join(path.read_bytes() for path in out.glob("part-*"))
    starts = [match.start() for match in re.finditer(rb"\x1f\x8b\x08\0", data)]
    members = [gzip.decompress(data[start:end]) for start, end in zip(starts, [*starts[1:], len(data)])]
    alone = [record for member in members for record in parse_warc(io.BytesIO(member))]
    assert [(r["url"], r["record_type"], r["content_type"]) for r in alone] == [
        ("dns:a.example", "resource", "text/dns"), ("http://a/", "response", "application/http; msgtype=response"),
        ("http://b/", "revisit", "application/http; msgtype=response"),
    ]
    assert alone[0]["payload"] == answer and alone[1]["payload"] == b"long " * 4_000_000
    named = name_revisited(read_warc(spark, str(out), payload=False), "url").select("url", "refers_to")
    assert {tuple(row) for row in named.collect()} == {("dns:a.example", None), ("http://a/", None), ("http://b/", "http://a/")}


def test_no_archives_give_no_records(spark, tmp_path):
    (tmp_path / "empty.arc").write_bytes(b"")
    out = str(tmp_path / "new")
    convert_archives(spark, str(tmp_path / "empty.arc"), out)
    assert read_arc(spark, str(tmp_path / "empty.arc")).isEmpty() and read_warc(spark, out).isEmpty()


def test_counts_equal_the_tokenizer(spark):
    # Equal sums of scores make ties; "z" and the accented letter are unknown.
    pieces = {"▁": -2.0, "a": -3.0, "b": -3.0, "ab": -6.0, "▁a": -5.0, "abb": -8.0, "▁ab": -7.0, "c": -1.0, "bc": -4.0}
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces.items()], 0, False))
    texts = ["", "ab", "abb abc", "zz zé a", "  a  b", "cabbage bab", "b" * 500]
    count = counter(UnigramVocabulary(pieces, byte_fallback=False))
    assert [count(t) for t in texts] == [len(tokenizer.encode("▁" + t.replace(" ", "▁")).ids) if t else 0 for t in texts]
    frame = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    assert [r.tokens for r in count_tokens(frame, UnigramVocabulary(pieces)).collect()][-1] == 0
    assert counter(UnigramVocabulary(pieces))("é") == 3  # the mark and two bytes


def test_counts_equal_a_model_that_normalises(tmp_path):
    texts = ["abc cab\n\nbad  cab ", " e\u0301 é \ufb01 ab\tabc", "　ab", "\n", " ", "", "▁a", "½ ab", "abc " * 5_000, "x" * 300]
    for fallback in (False, True):
        model = ModelProto()
        model.trainer_spec.model_type, model.trainer_spec.byte_fallback = TrainerSpec.UNIGRAM, fallback
        rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", remove_extra_whitespaces=True, add_dummy_prefix=True)
        model.normalizer_spec.CopyFrom(ModelProto.FromString(rules.serialized_model_proto()).normalizer_spec)
        plain = {"▁": -2.1, "a": -3.3, "b": -3.1, "c": -3.7, "ab": -4.2, "▁ab": -4.9, "▁abc": -6.3, "é": -7.0, "fi": -6.1, "d": -5.2, "ca": -5.9}
        pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *((piece, score, 1) for piece, score in plain.items())]
        pieces += [(f"<0x{byte:02X}>", 0.0, 6) for byte in range(256) if fallback]
        for piece, score, kind in pieces:
            model.pieces.add(piece=piece, score=score, type=kind)
        path = tmp_path / f"{fallback}.model"
        path.write_bytes(model.SerializeToString())
        count, tokenizer = counter(load_vocabulary(str(path))), sentencepiece.SentencePieceProcessor(model_file=str(path))
        assert [count(text) for text in texts] == [len(tokenizer.encode(text)) for text in texts]
