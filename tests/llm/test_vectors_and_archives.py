"""Vector links against all pairs, and archives by their exact round trip."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from emporium.llm import embedding_dedup, warc


def test_links_equal_those_of_all_pairs(spark):
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((40, 24))
    vectors = np.concatenate([c + 0.15 * draw.standard_normal((n, 24)) for c, n in zip(centres, [700, *range(1, 40)], strict=True)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, []), (9004, [1.0, None]), (9005, [1e200, 0.0]), (9006, [1e-200, 0.0])]
    table = spark.createDataFrame([*rows, *odd, rows[0]], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in embedding_dedup.link_vectors(table).collect()}
    assert len(got) == len(rows) + len(odd)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum()
    assert [got[i].n_links for i in range(9000, 9007)] == [0, 0, 0, 0, 0, 1, 1]
    assert got[9006].component_id == 9005 and not got[9006].kept


def test_isolated_pairs_are_found_among_many_vectors(spark):
    draw = np.random.default_rng(6)
    one, other = draw.standard_normal((2, 10_000, 32))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    vectors = np.concatenate([one, 0.901 * one + (1 - 0.901**2) ** 0.5 * other, np.repeat(one[:1], 500, axis=0)])
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}))
    got = embedding_dedup.link_vectors(table).toPandas().set_index("vec_id").sort_index()
    assert (got["n_links"][:20_000] > 0).mean() > 0.999
    assert got["n_links"][0] == 501 and (got["n_links"][20_000:] == 501).all() and got["n_links"][10_000] == 501
    assert (got["component_id"][20_000:] == 0).all() and got["kept"].sum() <= 10_010


def test_archives_give_back_every_page(spark, scratch_dir):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 300
    pages = [(1, "http://a/ b", long), (2, None, long), (3, "u", long + "x" * 90_000), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", ""), (1, "http://a/ b", long)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    folder = f"{scratch_dir}/archives"
    warc.write_archives(table, folder, segment_bytes=1000)
    payloads = {i: (html or "").encode() for i, _, html in pages}
    assert {r.page_id: bytes(r.payload) for r in warc.read_responses(spark, folder).collect()} == {i: p for i, p in payloads.items() if i != 1}
    got = {tuple(r) for r in warc.archive_index(spark, folder).collect()}
    expected = {(i, len(p), hashlib.sha1(p).hexdigest(), "revisit" if i == 1 else "response", 2 if i == 1 else None) for i, p in payloads.items()}
    assert got == expected


def test_a_short_archive_is_an_error():
    import io

    record = warc.records_of(1, None, "0", None, b"abc", 1000)[0]
    with pytest.raises(ValueError, match="cut short"):
        list(warc.parse(io.BytesIO(record[:-4])))
