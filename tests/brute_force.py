"""A sequential, pure-Python reference implementation of ingestion, used to verify the Spark jobs."""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import date

from batchgate.schema import (
    MANIFEST_COLUMNS,
    REQUIRED_COLUMNS,
    RESULT_COLUMNS,
    STORED_TEXT_COLUMNS,
)
from tests.helpers import read_table

MISSING_VALUES = {None, "", "NA", "NaN", "N/A", "na", "n/a", "NULL", "null"}
VARIANTS = "\u2206\U0001d6ab\U0001d6e5\U0001d71f\U0001d759\U0001d793"


def fold(text):
    return re.sub(f"[{VARIANTS}]", "Δ", text)


def match_key(text):
    return unicodedata.normalize("NFC", fold(text))


def codepoints(text):
    return " ".join(
        f"{character}=U+{ord(character):04X}"
        for character in text
        if not character.isascii()
    )


def number(cell):
    pattern = r" *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan) *"
    return (
        float(cell)
        if cell not in MISSING_VALUES
        and re.fullmatch(pattern, cell, re.ASCII | re.IGNORECASE)
        else None
    )


def parse_date(cell):
    if cell in MISSING_VALUES:
        return date(2025, 1, 1)
    if match := re.fullmatch(r"(\d\d?)/(\d\d?)/(\d\d)?(\d\d)", cell, re.ASCII):
        cell = f"{match[3] or 20}{match[4]}-{match[1]:0>2}-{match[2]:0>2}"
    try:
        return (
            date.fromisoformat(cell)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", cell, re.ASCII)
            else None
        )
    except ValueError:
        return None


def text(cell):
    return None if cell in MISSING_VALUES else cell


def stored_row(row):
    return (
        *(text(row[column]) for column in STORED_TEXT_COLUMNS),
        parse_date(row["date_added"]),
    )


def is_unreadable(row):
    return any(
        row.get(column) not in MISSING_VALUES and number(row[column]) is None
        for column in RESULT_COLUMNS[1:]
    )


def is_complete(row):
    log2fc = number(row.get("log2fc"))
    return (
        row.get("gene_id") not in MISSING_VALUES
        and log2fc is not None
        and not math.isnan(log2fc)
    )


def parse_csv(content):
    """Parse CSV bytes into ``(error, header, records)``, where each record is a dict."""
    try:
        remaining = content.decode().removeprefix("\ufeff")
    except UnicodeDecodeError:
        return "bad_encoding", None, []
    rows, fields = [], []
    while fields or (remaining := re.sub(r"\A(\r?\n)+", "", remaining)):
        match = re.match(
            r'(?:"((?:[^"]|"")*+)"|(?!")([^,\n]*?))(,|\r?\n|\Z)', remaining
        )
        if not match:
            return "malformed", None, []
        fields.append(match[2] if match[1] is None else match[1].replace('""', '"'))
        remaining = remaining[match.end() :]
        if match[3] != ",":
            rows, fields = [*rows, fields], []
    if not rows:
        return "empty_file", None, []
    header, *records = rows
    if any(len(record) != len(header) for record in records):
        return "malformed", None, []
    if len(set(header)) < len(header):
        return "repeated_column", None, []
    return None, header, [dict(zip(header, record, strict=True)) for record in records]


@dataclass
class Batch:
    manifest: list = field(default_factory=list)
    files: dict = field(default_factory=lambda: defaultdict(list))
    faults: dict = field(default_factory=dict)

    @property
    def ids(self):
        return [
            row["experiment_id"]
            for row in self.manifest
            if row["experiment_id"] not in MISSING_VALUES
        ]

    def kept(self, name):
        return list(filter(is_complete, self.files.get(name, [])))

    def counts(self):
        n_complete = sum(len(self.kept(name)) for name in self.ids)
        return (
            len(self.manifest),
            n_complete,
            sum(map(len, self.files.values())) - n_complete,
        )

    def outcome(self, genes, stored_ids):
        return next(self.broken_rules(genes, stored_ids), "accepted")

    def broken_rules(self, genes, stored_ids):
        ids = self.ids
        pair_counts = Counter(
            (name, row["gene_id"]) for name in set(ids) for row in self.kept(name)
        )
        unreadable = {
            path
            for path, error in self.faults.items()
            if error not in ("no_manifest", "no_results_files")
        }
        violations = {
            "bad_layout": set(self.faults) - unreadable,
            "bad_manifest_file": "experiments.csv" in unreadable,
            "bad_date": any(
                parse_date(row["date_added"]) is None for row in self.manifest
            ),
            "missing_required": any(
                row[column] in MISSING_VALUES
                for row in self.manifest
                for column in REQUIRED_COLUMNS
            ),
            "duplicate_id": len(set(ids)) < len(ids),
            "semicolon_in_id": any(";" in name for name in ids),
            "already_stored": stored_ids & set(ids),
            "ambiguous_id": len(set(map(match_key, ids))) < len(set(ids)),
            "bad_results_file": unreadable - {"experiments.csv"},
            "bad_number": any(
                is_unreadable(row) for rows in self.files.values() for row in rows
            ),
            "orphan_file": any(
                rows and name not in ids for name, rows in self.files.items()
            ),
            "no_results": not all(self.files.get(name) for name in ids),
            "no_usable_rows": not all(map(self.kept, ids)),
            "duplicate_pair": any(n > 1 for n in pair_counts.values()),
            "unknown_gene": any(gene not in genes for _, gene in pair_counts),
        }
        return (rule for rule, is_violated in violations.items() if is_violated)


def stem(path):
    match = re.fullmatch(r"results/([^/]+)\.csv", path)
    return match and match[1]


def read_batch(files):
    """Parse a batch from a dict mapping file paths to their contents."""
    batch = Batch()
    error, header, records = parse_csv(files.get("experiments.csv", b""))
    if header == list(MANIFEST_COLUMNS):
        batch.manifest = records
    else:
        batch.faults["experiments.csv"] = (
            (error or "wrong_header") if "experiments.csv" in files else "no_manifest"
        )
    columns = set()
    for path in filter(stem, files):
        error, header, batch.files[stem(path)] = parse_csv(files[path])
        columns.update(header or ())
        if error:
            batch.faults[path] = error
    if not batch.files:
        batch.faults["results/"] = "no_results_files"
    elif columns and not columns.issuperset(RESULT_COLUMNS):
        batch.faults["results/"] = "missing_column"
    return batch


def clean_folder(files):
    """Normalize delta variants in CSVs, yielding ``(path, new_path, name_clash, n_replaced, new_content)`` per file."""
    target_path_counts = Counter(fold(path) for path in files if path.endswith(".csv"))
    for path, content in files.items():
        if path.endswith(".csv"):
            content, n_replaced = re.subn(
                "|".join(VARIANTS).encode(), "Δ".encode(), content
            )
            has_collision = target_path_counts[fold(path)] > 1
            yield path, (
                path if has_collision else fold(path)
            ), has_collision, n_replaced, content
        else:
            yield path, path, False, 0, content


def read_uploads(tables_dir):
    """Return each upload's file contents by path, ordered by ``upload_id``."""
    uploads = defaultdict(dict)
    for row in read_table(tables_dir, "upload_files"):
        uploads[row["upload_id"]][row["file_path"]] = row["content"]
    return dict(sorted(uploads.items()))


def read_pending_batches(tables_dir, normalize_id=str):
    """Return the pending batches in arrival order."""
    batches = defaultdict(Batch)
    for row in read_table(tables_dir, "manifest_rows"):
        batches[row["batch_id"]].manifest.append(
            row | {"experiment_id": normalize_id(row["experiment_id"] or "")}
        )
    for row in read_table(tables_dir, "result_rows"):
        if name := stem(f"results/{row['file_name']}"):
            batches[row["batch_id"]].files[normalize_id(name)].append(row)
    arrival_order = sorted(
        (row["received_at"], row["batch_id"])
        for row in read_table(tables_dir, "batches")
    )
    return {batch_id: batches[batch_id] for _, batch_id in arrival_order}


def read_distinct_values(tables_dir, table, column):
    return {row[column] for row in read_table(tables_dir, table)}


def ingest(batches, genes, stored_ids=(), ingest_ids=()):
    """Ingest batches sequentially, yielding ``(batch_id, batch, outcome, ingest_id)`` for each."""
    stored_ids = set(stored_ids)
    ingest_id = max(ingest_ids, default=0)
    for batch_id, batch in batches.items():
        outcome = batch.outcome(genes, stored_ids)
        if outcome == "accepted":
            stored_ids.update(batch.ids)
            ingest_id += 1
        yield batch_id, batch, outcome, ingest_id if outcome == "accepted" else None
