"""File formats and the read and write options needed for lossless round trips."""

import uuid
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    write_options: dict[str, str] = field(default_factory=dict)
    read_options: dict[str, str] = field(default_factory=dict)


# Use RFC 4180 quoting, which spreadsheets and dashboards expect, and preserve whitespace.
# A header that does not match the declared schema is an error.
_CSV = {
    "header": "true",
    "enforceSchema": "false",
    "escape": '"',
    # Defaults to NUL, which the reader would then drop from quoted strings.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Write options for CSV and JSON. Gzip is not splittable, so files are kept small.
COMPRESSIONS = {
    "none": {},
    "gzip": {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": "1000000",
    },
}

FORMATS = {
    "parquet": FileFormat(),
    "orc": FileFormat(),
    "json": FileFormat({"ignoreNullFields": "false"}, {"mode": "FAILFAST"}),
    "csv": FileFormat(
        # Multiline CSV is not splittable, so files are kept small.
        {**_CSV, "lineSep": "\n", "emptyValue": '""', "maxRecordsPerFile": "1000000"},
        # An unquoted empty field is null and a quoted one is an empty string. Spark distinguishes
        # them only if nullValue is a sentinel that never occurs in the data.
        {
            **_CSV,
            "nullValue": uuid.uuid4().hex,
            "multiLine": "true",
            "mode": "FAILFAST",
        },
    ),
}
