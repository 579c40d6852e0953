"""Small synthetic tables of edge-case values. All data, including the corrupted bytes, is generated for the tests."""

import math
import random
from datetime import UTC, date, datetime, timedelta

from batchgate.schema import RESULT_COLUMNS, STORED_TEXT_COLUMNS
from tests.helpers import csv_text, manifest_csv, manifest_row

GENES = [f"g{number}" for number in range(14)]

# Deltas and their look-alikes, composed and decomposed accents, and a Kelvin sign, whose NFC form is ASCII.
LOOKALIKE_IDS = [
    "aΔ",
    "a\u2206",
    "a\U0001d6ab",
    "a\u03b4",
    "\u00e9Δ",
    "e\u0301\U0001d793",
    "e\u0301Δ",
]
LOOKALIKE_IDS += ["K1", "\u212a1"]
SPECIAL_CHARACTER_IDS = ["_u", ".h", "a:b", "a b", "a+b", "a%20b", "x[1]", "v1.csv"]
SPECIAL_CHARACTER_IDS += ['say "hi"', "a,b", "b\\", "two\nlines", " NA"]
BAD_IDS = ["NA", "", None, "a;b", "<null id>", "null"]

TEXTS = [
    None,
    "",
    "NA",
    "n/a",
    "None",
    " na ",
    "heat",
    "Heat",
    " heat ",
    "\u2206x  y",
    "Δx y",
    "\u03b4x y",
]
TEXTS += [
    "e\u0301",
    "\u00e9",
    '"quoted", with\r\nbreaks\rand\\',
    "007",
    "\U0001d759\U0001d759",
]
DATES = ["2024-02-29", "3/4/25", "12/31/1999", "NA", "", None, "01/02/99", "1500-03-01"]
BAD_DATES = [
    "2023-02-29",
    "2024-2-3",
    "13/1/24",
    "soon",
    " 3/4/25",
    "3/4/25\n",
    "1/2/345",
    "0000-01-01",
]

NUMBERS = [
    "1.5",
    "1.50",
    "-0",
    "0",
    ".5",
    "2.",
    "3E-4",
    "+7",
    " -2 ",
    "inf",
    "-Infinity",
    "1e999",
    "-1.25",
    "4",
]
MISSING_NUMBERS = ["NA", "", None, "NaN", "nan", "-nan", " NaN"]
BAD_NUMBERS = [
    "1d",
    "0x1p3",
    "1,5",
    "high",
    ".",
    "1e",
    "\t1",
    "1\n",
    "\u0663",
    "1 2",
    "--1",
    "None",
    "\u22121",
]
BAD_GENES = ["G1", " g2 ", "g3.1", "shared", "ONLY", "g1.2.3", "Δg", "x" * 600]

HEADERS = [RESULT_COLUMNS, ("log2fc", "", "gene_id", "stat_value")]
HEADERS += [("stat_value", "experiment_id", "gene_id", "log2fc"), ("log2fc", "gene_id")]

CORRUPTIONS = [
    lambda content: b"",
    lambda content: content[:-3],
    lambda content: content + b"1,2,3,4,5,6\n",
    lambda content: content + b'"never closed',
    lambda content: content + b'"a"b\n\xff',
    lambda content: content.replace(b",", b";"),
    lambda content: content.replace(b"log2fc", b"gene_id").replace(b"notes", b"doi"),
    lambda content: content.replace(b"geo_id,notes", b"notes,geo_id"),
]


def tables(seed):
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    names = ["shared", "Shared", "only", "G5", None]
    genes = [
        {"gene_id": gene, "gene_name": names[n] if n < len(names) else None}
        for n, gene in enumerate(GENES)
    ]
    return {
        "genes": genes,
        **_generate_store_tables(rng),
        **_generate_pending_tables(rng),
        "upload_files": _generate_uploads(rng),
    }


def _maybe_inject_edge_case(rng, edge_cases, default, rate=0.03):
    return rng.choice(edge_cases) if rng.random() < rate else default


def _generate_store_tables(rng):
    ids = [
        *rng.sample(LOOKALIKE_IDS, 5),
        *rng.sample(SPECIAL_CHARACTER_IDS, 4),
        "NA",
        "",
        "a/b",
        "Δ" * 126,
        "n0",
        "n1",
    ]
    experiments = [
        {column: rng.choice(TEXTS) for column in STORED_TEXT_COLUMNS}
        | {
            "experiment_id": experiment_id,
            "display_label": rng.choice(TEXTS[1:]),
            "experiment_class": "contrast",
        }
        | {
            "data_type": rng.choice(["proteome", "transcriptome"]),
            "treatment": rng.choice(["heat", "heat", "NA"]),
        }
        | {"date_added": date(2020, 1, rng.randint(1, 28))}
        for experiment_id in ids
    ]
    values = [1.5, -0.0, 0.0, 0.5, 2.0, -1.25, 4.0, math.inf, -math.inf, math.nan]
    de_results = [
        {"gene_id": gene, "experiment_id": experiment_id}
        | {"log2fc": rng.choice(values), "stat_value": rng.choice([None, *values])}
        for experiment_id in sorted({*rng.sample(ids, 12), *LOOKALIKE_IDS[:3], "gone"})
        for gene in rng.sample([*GENES, "retired"], rng.choice([1, 2, 9, 15]))
    ]
    de_results += [
        {"gene_id": "g0", "experiment_id": experiment_id, "log2fc": -0.0}
        for experiment_id in ("twin", "other twin")
    ]
    id_lists = [
        None,
        "",
        ";;",
        "n0;n0;gone",
        *(";".join(rng.sample(ids, 3)) for _ in range(5)),
    ]
    ingest_log = [
        {
            "ingest_id": 3 * n,
            "n_experiments": n % 4,
            "n_results": n,
            "n_results_dropped": 0,
            "experiment_ids": id_list,
        }
        for n, id_list in enumerate(id_lists)
    ]
    return {
        "experiments": experiments,
        "de_results": de_results,
        "ingest_log": ingest_log,
    }


def _batch(rng):
    """Generate manifest rows and result rows by file name. IDs repeat across batches to create conflict chains."""
    id_pool = rng.choice(
        [
            LOOKALIKE_IDS,
            SPECIAL_CHARACTER_IDS,
            *[[f"n{number}" for number in range(40)]] * 2,
        ]
    )
    manifest, files = [], {}
    for experiment_id in rng.sample(id_pool, rng.choice([0, 1, 1, 2, 2, 3])):
        experiment_id = _maybe_inject_edge_case(rng, BAD_IDS, experiment_id, 0.08)
        fields = {
            column: rng.choice(TEXTS)
            for column in ("strain", "genetic_background", "notes", "geo_id")
        }
        fields |= {
            "treatment": _maybe_inject_edge_case(rng, TEXTS, "heat", 0.2),
            "display_label": _maybe_inject_edge_case(rng, ["na"], "\u2206 label"),
        }
        fields |= {
            "date_added": _maybe_inject_edge_case(
                rng, BAD_DATES, rng.choice(DATES), 0.05
            )
        }
        manifest += [manifest_row(experiment_id, **fields)] * _maybe_inject_edge_case(
            rng, [2], 1
        )
        mismatched_names = [
            f"{experiment_id}.CSV",
            f"sub/{experiment_id}.csv",
            f"{experiment_id}x.csv",
            *(f"{other_id}.csv" for other_id in id_pool[:9]),
        ]
        files[
            _maybe_inject_edge_case(
                rng,
                mismatched_names,
                f"{experiment_id}.csv",
                0.5 if id_pool is LOOKALIKE_IDS else 0.06,
            )
        ] = _generate_result_records(rng)
    return manifest, files


def _generate_result_records(rng):
    error_rate = rng.choice([0, 0, 0, 0.1])
    return [
        {
            "gene_id": _maybe_inject_edge_case(
                rng,
                ["NA", None],
                _maybe_inject_edge_case(
                    rng, [*BAD_GENES, *GENES[:8]], gene, 2 * error_rate
                ),
            ),
            "log2fc": _maybe_inject_edge_case(
                rng,
                MISSING_NUMBERS,
                _maybe_inject_edge_case(
                    rng, BAD_NUMBERS, rng.choice(NUMBERS), error_rate / 3
                ),
                0.1,
            ),
            "stat_value": _maybe_inject_edge_case(
                rng, BAD_NUMBERS, rng.choice(NUMBERS + MISSING_NUMBERS), error_rate / 3
            ),
        }
        for gene in rng.sample(
            GENES, _maybe_inject_edge_case(rng, [0], rng.choice([1, 3, 14]))
        )
    ]


def _generate_pending_tables(rng):
    def generate_timestamp():
        return datetime(2024, 1, 31, 20, tzinfo=UTC) + timedelta(
            hours=rng.randrange(12)
        )

    duplicate_row = {"gene_id": "g0", "log2fc": "0", "stat_value": None}
    non_numeric_row = {"gene_id": "g1", "log2fc": "high", "stat_value": "high"}
    batches = [
        ([], {"twin.csv": [duplicate_row, duplicate_row, non_numeric_row]}),
        *(_batch(rng) for _ in range(150)),
    ]
    rows = {"batches": [], "manifest_rows": [], "result_files": [], "result_rows": []}
    for batch_id, (manifest, files) in enumerate(batches, start=2**60):
        if rng.random() < 0.95:
            sender = rng.choice(["lab", "Lab", None, "(unknown)"])
            rows["batches"].append(
                {
                    "batch_id": batch_id,
                    "sender": sender,
                    "received_at": generate_timestamp(),
                }
            )
        rows["manifest_rows"] += [row | {"batch_id": batch_id} for row in manifest]
        for file_name, records in files.items():
            file_metadata = {
                "batch_id": batch_id,
                "file_name": file_name,
                "modified_at": generate_timestamp(),
            }
            header = rng.choice(
                [
                    *HEADERS,
                    None,
                    (),
                    (None,),
                    ("",),
                    ("log2fc", "log2fc"),
                    ("a,b",),
                    ("a", "b"),
                ]
            )
            rows["result_files"] += [
                file_metadata | {"header_names": header}
            ] * _maybe_inject_edge_case(rng, [0], 1)
            rows["result_rows"] += [file_metadata | record for record in records]
    return rows


def _generate_uploads(rng):
    uploads = [
        {
            "results/a\u2206.csv": b"\xff\xe2\x88\x86\r",
            "results/aΔ.csv": b"",
            "\u2206.txt": "\u2206".encode(),
        }
    ]
    for experiment_id, lines in {
        "twice": b"g1,1,1\ng1,1,1\n",
        "useless": b"g1,NA,1\n",
    }.items():
        manifest = manifest_csv(manifest_row(experiment_id)).encode()
        uploads.append(
            {
                "experiments.csv": manifest,
                f"results/{experiment_id}.csv": b"gene_id,log2fc,stat_value\n" + lines,
            }
        )
    for _ in range(150):
        manifest, files = _batch(rng)
        texts = {
            _maybe_inject_edge_case(
                rng, ["experiments.csv.txt"], "experiments.csv"
            ): manifest_csv(*manifest)
        }
        for file_name, records in files.items():
            header = rng.choice(HEADERS)
            lines = [
                [record.get(column, "x") for column in header] for record in records
            ]
            texts[f"results/{file_name}"] = csv_text(
                header, lines, rng.choice(["\n", "\r\n", "\n\n"])
            )
        encoded = {
            path: text.encode(rng.choice(["utf-8", "utf-8-sig"]))
            for path, text in texts.items()
        }
        uploads.append(
            {
                path: _maybe_inject_edge_case(rng, CORRUPTIONS, bytes, 0.08)(content)
                for path, content in encoded.items()
            }
        )
    return [
        {"upload_id": upload_id, "file_path": path, "content": content}
        for upload_id, files in enumerate(uploads, start=-3)
        for path, content in files.items()
    ]
