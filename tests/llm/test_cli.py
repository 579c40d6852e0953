"""End-to-end tests for the CLI commands, using real input and output files."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from batchgate.llm.cli import main
from batchgate.llm.token_files import read_tokens
from batchgate.llm.tokenizing import get_tokenizer_path
from tests.llm.corpora import collect_by_id, table, words
from tests.llm.test_tokens import BYTE_BPE, as_bytes, reference_token_ids

STORY, OTHER = (" ".join(f"{stem}{i}" for i in range(60)) for stem in ("word", "Wört"))
TEXTS = {
    1: STORY,
    2: f"{STORY} again",
    3: f"{OTHER}\n{STORY}",
    4: "Share and enjoy.",
    5: None,
}


@pytest.fixture
def documents(tmp_path):
    pq.write_table(table(TEXTS), tmp_path / "documents.parquet")
    return str(tmp_path / "documents.parquet")


@pytest.fixture
def run(spark, documents, tmp_path):
    def run_command(command, *args, read=spark.read.parquet):
        main([command, documents, str(tmp_path / command), *args], spark)
        return read(str(tmp_path / command))

    return run_command


@pytest.mark.parametrize(
    ("command", "left"),
    [
        ("drop-repetitive", {doc_id: TEXTS[doc_id] for doc_id in (1, 2, 3)}),
        ("drop-lines", TEXTS | {3: OTHER}),
        ("drop-passages", TEXTS | {2: " again", 3: f"{OTHER}\n"}),
        ("drop-copies", {doc_id: TEXTS[doc_id] for doc_id in (1, 3, 4, 5)}),
    ],
)
def test_cleaning_commands_write_cleaned_documents_with_input_columns(
    run, command, left
):
    cleaned_df = run(command)
    assert cleaned_df.columns == table({}).column_names
    assert {
        row.doc_id: (row.text, row.n_chars or 0) for row in cleaned_df.collect()
    } == {doc_id: (text, len(text or "")) for doc_id, text in left.items()}


def test_report_commands(run, documents, tmp_path):
    (tmp_path / "catalog").mkdir()
    (tmp_path / "catalog" / "Made up 1+.txt").write_text("Share\nAND enjoy")
    actual = collect_by_id(run("licenses", "--catalog", str(tmp_path / "catalog")))
    assert {doc_id: row["license"] for doc_id, row in actual.items()} == dict.fromkeys(
        TEXTS
    ) | {4: "Made up 1+"}
    assert len({tuple(row.fingerprint) for row in run("fingerprint").collect()}) == len(
        TEXTS
    )
    scores = collect_by_id(run("score", documents, "--order", "2"))
    assert scores[3]["score"] < scores[1]["score"] < scores[5]["score"] < 0


def test_mix_excludes_sources_without_a_weight(run):
    word_counts = Counter()
    for row in run("mix", "web=1", "books=1", "--share", "0.5").collect():
        word_counts[row.source] += len(words(row.text))
    assert word_counts == {"web": 61, "books": 61}


def test_tokenize_and_pack_preserve_all_tokens(spark, run, tokenizer_dir):
    path = get_tokenizer_path(BYTE_BPE)
    ids = reference_token_ids(TEXTS, path, 2)
    tokens_df = run(
        "tokenize", path, "2", read=lambda output_dir: read_tokens(spark, output_dir)
    )
    assert {row.doc_id: row.ids for row in tokens_df.collect()} == {
        doc_id: as_bytes(ids[doc_id]) for doc_id in TEXTS
    }
    sequences = run("pack", path, "2", "--capacity", "100").collect()
    assert {len(row.ids) for row in sequences} == {400}
    assert sum(row.n_tokens for row in sequences) == sum(map(len, ids.values()))


def test_rejects_existing_output_path(spark, documents):
    with pytest.raises(SystemExit):
        main(["drop-lines", documents, documents], spark)
    assert pq.read_table(documents) == table(TEXTS)
