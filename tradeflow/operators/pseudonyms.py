"""Pseudonyms for personal data that keep equal values equal."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.keys import match_key, phone_key

BLOCK = 64


def keyed_hash(secret: str, kind: str, text: Column) -> Column:
    """HMAC-SHA256 of a text as hex digits, with a key of its own for each ``kind`` of value."""
    key = hashlib.sha256(f"{kind}:{secret}".encode()).digest().ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def email_pseudonym(secret: str, email: str) -> Column:
    """The same for all spellings that differ in case and surrounding spaces only."""
    return F.concat(keyed_hash(secret, "email", match_key(email)), F.lit("@example.invalid"))


def name_pseudonym(secret: str, name: str) -> Column:
    return F.concat(F.lit("Person "), keyed_hash(secret, "name", F.col(name)))


def phone_pseudonym(secret: str, phone: str) -> Column:
    """Digits that start with 0, the same for all spellings of a number; null without a digit."""
    found = keyed_hash(secret, "phone", phone_key(phone))
    parts = [F.lpad(F.conv(F.substring(found, start, 15), 16, 10), 19, "0") for start in (1, 16)]
    return F.concat(F.lit("0"), *parts)


PSEUDONYMS = {"email": email_pseudonym, "full_name": name_pseudonym, "phone": phone_pseudonym}


def pseudonymise(table: DataFrame, secret: str) -> DataFrame:
    """Replace ``email``, ``full_name`` and ``phone``, where the table has them; null stays null.

    Equal values get equal pseudonyms in all tables, so joins and groupings give the same results.
    Only who knows ``secret`` can compute a value's pseudonym; it is part of the plan, so keep the
    logs of the job as safe as the secret.
    """
    return table.withColumns({name: make(secret, name) for name, make in PSEUDONYMS.items() if name in table.columns})
