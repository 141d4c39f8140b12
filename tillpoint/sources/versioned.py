"""Versioned outputs: replace a table by committing a newer version, never by deleting.

A versioned table lives under a root folder.  Each write goes to a fresh
folder ``<root>/<prefix><NNNNNNNNN>-<random>`` and is then committed by
creating the marker ``<root>/_commits/<NNNNNNNNN>.json`` (written under a
temporary name and renamed, so it appears whole or not at all).  Readers take
the highest committed number.  Older versions and abandoned attempts stay
where they are; nothing is removed, so a reader that resolved an older
version keeps reading it undisturbed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from tillpoint.sources import fs

COMMITS = "_commits"


def latest(spark: SparkSession, root: str) -> dict | None:
    """The newest commit record under ``root``, or None when nothing was committed."""
    names = [n for n in fs.list_names(spark, f"{root.rstrip('/')}/{COMMITS}") if n.endswith(".json")]
    if not names:
        return None
    text = fs.read_text(spark, f"{root.rstrip('/')}/{COMMITS}/{max(names)}")
    return json.loads(text) if text else None


def latest_number(spark: SparkSession, root: str) -> int:
    record = latest(spark, root)
    return -1 if record is None else int(record["number"])


def new_folder(root: str, number: int, prefix: str = "v") -> str:
    """A folder name no earlier attempt can have used."""
    return f"{root.rstrip('/')}/{prefix}{number:09d}-{uuid.uuid4().hex[:12]}"


def commit(spark: SparkSession, root: str, number: int, record: dict) -> None:
    """Publish ``record`` as commit ``number``; fails if that number is already taken."""
    body = dict(record, number=number)
    fs.write_text_atomic(spark, f"{root.rstrip('/')}/{COMMITS}/{number:09d}.json", json.dumps(body))


def current_folder(spark: SparkSession, root: str) -> str:
    """The folder of the newest committed version of a single-folder table."""
    record = latest(spark, root)
    if record is None:
        raise FileNotFoundError(f"nothing committed under {root}")
    return record["folder"]


def write_new_version(spark: SparkSession, root: str, write) -> str:
    """Write a new version with ``write(folder)`` and commit it; returns the folder.

    Versions are numbered from 1.  Where another writer commits the number first, this version takes the next.
    """
    number = max(latest_number(spark, root), 0) + 1
    folder = new_folder(root, number)
    write(folder)
    while True:
        try:
            commit(spark, root, number, {"folder": folder})
            return folder
        except FileExistsError:
            number += 1
