"""Synthetic documents that cover edge cases for the corpus operators."""

import random
import re

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "anchor",
    "bucket",
    "count",
    "dropped",
    "Dropped_",
    "group",
    "key",
    "label",
    "length",
    "measures",
    "n",
    "offset",
    "part",
    "place",
    "position",
    "row",
    "size",
    "start",
    "taken",
    "kept",
    "a.b c",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "two words",
    "\n\nleading and trailing line feeds\n\n",
    "İstanbul ÉCOLE ΟΔΟΣ straße K",
    "no\xa0break em　wide\x85next \xa0 x     y",
    "nul\x00inside and\x1cseparators\x1f too",
    "😀 astral 𝚫 and é combined  ́alone",
    "it's we'll  they're\r\n12345 3.14 <|endoftext|> ### $$$ a|b",
    "日本語のテキストには空白がありません。" * 12,
    "a" * 350,
    "ab " * 200,
)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def shingles(text, n):
    tokens = words(lower_ascii(text))
    return {
        tuple(tokens[i : i + n]) for i in range(max(1, len(tokens) - n + 1)) if tokens
    }


def generate_prose(rng, n_words):
    syllables = ("ka", "lo", "mi", "né", "ru", "so", "tü", "va", "we", "xi", "Yo", "zu")
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices((" ", ", ", ".\n"), (20, 2, 1))[0] for word in random_words
    ).strip()


def perturb_text(rng, text, replacement_rate):
    return " ".join(
        generate_prose(rng, 1) if rng.random() < replacement_rate else word
        for word in text.split(" ")
    )


def generate_corpus(seed=0, n_plain=40, long_words=6000):
    """Generate texts by ID: edge cases, prose, exact and near duplicates, shared lines and passages, one long text."""
    rng = random.Random(seed)
    plain = [generate_prose(rng, rng.randint(1, 400)) for _ in range(n_plain)]
    passage = generate_prose(rng, 70)
    footer = "Subscribe to our made-up newsletter"
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        *plain,
        *plain[:4],
        *[plain[4]] * 6,
        generate_prose(rng, long_words),
    ]
    texts += [
        perturb_text(rng, text, rate)
        for text in plain[:8]
        for rate in (0.01, 0.04, 0.08)
    ]
    texts += [
        f"{generate_prose(rng, 30)} {passage} {generate_prose(rng, 30)}\n{footer}"
        for _ in range(12)
    ]
    texts += [f"  {footer.upper()}\t\n{generate_prose(rng, 20)}\n{footer}"]
    texts += [f"{passage} {generate_prose(rng, 900)} {passage}", passage * 3]
    ids = [
        -(2**63),
        2**63 - 1,
        2**53 + 1,
        *rng.sample(range(-50, 5000), len(texts) - 3),
    ]
    rng.shuffle(ids)
    return dict(zip(ids, texts, strict=True))


def table(rows):
    """Build an Arrow documents table from texts by ID, or ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    rows = rows.items() if isinstance(rows, dict) else rows
    sources = ("web", "web", "books", "Zines", "ébauches", None)
    full_rows = [(*row, sources[(row[0] or 0) % len(sources)])[:3] for row in rows]
    records = [
        {"doc_id": i, "text": text, "source": source, "n_chars": len(text or "")}
        for i, text, source in full_rows
    ]
    return pa.Table.from_pylist(records, SCHEMA)


def create_corpus_df(spark, rows, n_partitions=3):
    """Build the same documents as ``table`` in a DataFrame, adding ``CONFLICTING_COLUMNS``."""
    documents = table(rows)
    for name in CONFLICTING_COLUMNS:
        documents = documents.append_column(
            name, pa.array([name] * len(documents), pa.string())
        )
    return spark.createDataFrame(documents).repartition(n_partitions)


def add_noise_rows(texts):
    """Add rows that must not affect results: exact duplicates, truncated texts with the same ID, and null IDs."""
    sample_rows = [(doc_id, text) for doc_id, text in texts.items() if text][:30]
    truncated_rows = [(doc_id, text[:-1]) for doc_id, text in sample_rows]
    return [
        *texts.items(),
        *sample_rows[::2],
        *truncated_rows,
        (None, sample_rows[-1][1]),
        (None, None),
    ]


def collect_by_id(df):
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop("doc_id"): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
