"""Jobs that pass the edit data on in another form: archives, a history table, a pseudonymous copy.

Run as::

    python -m edittally.plans.releases archive INPUT OUTPUT
    python -m edittally.plans.releases history INPUT OUTPUT
    python -m edittally.plans.releases pseudonyms INPUT OUTPUT --secret-file FILE

``archive`` writes ``OUTPUT/archives/edits/YYYY-MM.log`` and the table ``OUTPUT/catalogue``; ``history``
takes the edit feed (Parquet) and writes the tables ``OUTPUT/versions`` and ``OUTPUT/quarantine``;
``pseudonyms`` writes text that the count jobs can read.  Each fails if OUTPUT already exists.
"""

from __future__ import annotations

import argparse
import sys
from pathlib import Path

from pyspark.sql import DataFrame

from edittally.operators.archive import archive_catalogue, write_archives
from edittally.operators.feed import version_history
from edittally.operators.pseudonyms import pseudonymise
from edittally.plans.jobs import load_lines
from edittally.session import get_session, refuse_existing


def archive_edit_log(lines: DataFrame, output: str) -> None:
    """Write one text file per month and the catalogue of the files in them."""
    refuse_existing(lines.sparkSession, output)
    write_archives(lines, f"{output}/archives")
    archive_catalogue(lines).write.parquet(f"{output}/catalogue")


def keep_version_history(events: DataFrame, output: str) -> None:
    """Write the versions of every edit, and the edits whose deliveries contradict each other."""
    refuse_existing(events.sparkSession, output)
    versions, quarantine = version_history(events)
    versions.write.parquet(f"{output}/versions")
    quarantine.write.parquet(f"{output}/quarantine")


def release_edit_log(lines: DataFrame, output: str, secret: bytes) -> None:
    """Write the lines as text, with pseudonyms for users."""
    refuse_existing(lines.sparkSession, output)
    pseudonymise(lines, secret).select("line").write.text(output)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m edittally.plans.releases", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=["archive", "history", "pseudonyms"])
    parser.add_argument("input", help="text files of the edit log, or a Parquet table")
    parser.add_argument("output", help="new output location")
    parser.add_argument("--secret-file", type=Path, help="file with the secret; as an argument it would end up in logs")
    parser.add_argument("--input-format", choices=["text", "parquet"], default="text", help="of the edit log")
    args = parser.parse_args(argv)
    if args.job == "pseudonyms" and not args.secret_file:
        parser.error("pseudonyms needs --secret-file")
    spark = get_session(f"edittally {args.job}")
    output = args.output.rstrip("/")
    try:
        if args.job == "history":
            keep_version_history(spark.read.parquet(args.input), output)
        elif args.job == "archive":
            archive_edit_log(load_lines(spark, args.input, args.input_format), output)
        else:
            release_edit_log(load_lines(spark, args.input, args.input_format, places=False), output, args.secret_file.read_bytes().strip())
    except FileExistsError as exc:
        print(str(exc), file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
