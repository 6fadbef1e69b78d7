import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewright.llm import pfor, queries
from tablewright.llm.tables import read_table, tokenizer_file
from tablewright.llm.token_files import TokenFile, read_token_files, write_token_files
from tablewright.llm.tokenizing import WordEncoder, encoder_for
from tests.llm.corpus import documents, make_documents_df
from tests.llm.test_arrays import no_deadline
from tests.support import data_folder, tuples


def brute_force(rows, tokenizer_name):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    offset = 0
    results = []
    for doc_id, text in sorted((row[0], row[1] or "") for row in rows):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        results.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    return results


@no_deadline
@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(40, 50), min_size=1, max_size=90),
    st.integers(1, 9),
    st.sampled_from([0, 50, 90, 100]),
)
def test_pfor_round_trips_any_uint32_values(values, repeats, percentile):
    values = values * repeats
    data, offsets = pfor.encode(np.array(values, np.uint32), percentile)
    assert pfor.decode(data, offsets[:-1])[: len(values)].tolist() == values


def test_pfor_stores_outlier_as_exception_without_increasing_bit_width():
    values = 1_000_000 + np.arange(128) % 8
    values[77] = 4_000_000_000
    data, _ = pfor.encode(values)
    assert len(data) == 6 + 3 * 16 + 5


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip_rows_in_order(spark, tmp_path, name):
    edge_case_text = (
        "ΟΔΟΣ Σ é ́e it 's it's İ <|endoftext|>x <|endoftext|> a b 1½ \x1f"
    )
    edge_case_text += " Öl. öl,, ßß? ЯЙ! a.b, ,a x's. <|ENDOFTEXT|> e\u0301. µ ÿ: ."
    rows = [*documents(), (600, edge_case_text), (601, "b"), (601, "a"), (601, "a")]
    docs_df = make_documents_df(spark, [*rows, (None, "no id")])
    (tmp_path / "left-by-a-lost-task.tokens").write_bytes(b"made up for the test")
    write_token_files(
        docs_df, str(tmp_path), tokenizer_file(name), end_id=2, ids_per_file=2000
    )
    assert tuples(read_token_files(spark, str(tmp_path))) == brute_force(rows, name)
    assert isinstance(
        encoder_for(tokenizer_file(name)), WordEncoder
    ) == name.startswith("word")
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), tokenizer_file(name), end_id=2)


def test_token_file_supports_range_reads(spark, tmp_path):
    rows = [max(documents(), key=lambda row: row[4] or 0)]
    queries.write_and_summarize_tokens(make_documents_df(spark, rows), str(tmp_path))
    ids = np.frombuffer(brute_force(rows, queries.TOKENIZER)[0][3], "<u4")
    with pa.OSFile(str(next(tmp_path.glob("*.tokens")))) as stream:
        token_file = TokenFile(stream)
        for start, end in [(0, 0), (127, 129), (256, 384), (5000, len(ids))]:
            assert np.array_equal(token_file.read(start, end), ids[start:end])


def test_query_returns_token_id_checksums(spark):
    folder = data_folder("sf0.001")
    expected = brute_force(
        read_table(spark, folder, "documents").collect(), queries.TOKENIZER
    )
    actual = tuples(queries.token_round_trip(spark, folder))
    assert actual == [(*row[:3], zlib.crc32(row[3])) for row in expected]
