"""Deterministic name-based keys (UUID version 5) as Column expressions.

A key is the SHA-1 based UUID of the UTF-8 concatenation of its parts under
a fixed namespace.  Computing it with ``sha1`` and string functions keeps
key derivation inside whole-stage code generation instead of a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Namespace of every shipment key.
KEY_NAMESPACE = "a9a4bcdf-4a6e-5fec-8277-66d655aae78a"


def uuid5(*parts: Column, namespace: str = KEY_NAMESPACE, separator: str = "") -> Column:
    """UUIDv5 of ``parts`` joined by ``separator`` (none by default).

    Joining without a separator keeps keys compatible with existing tables,
    at the price that ``("ab", "c")`` and ``("a", "bc")`` collide; pass a
    separator for new key spaces.  Any NULL part gives a NULL key.
    """
    # ``concat`` is NULL if any part is, so each part is worked out once.
    between = [x for part in parts for x in (F.lit(separator), part)][1:] if separator else parts
    name = F.concat(*between)
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace.replace("-", ""))), F.encode(name, "UTF-8")))

    def layout(d: Column) -> Column:
        # RFC 4122: version nibble 5 at hex digit 13, variant bits 10xx at digit 17.
        variant = F.translate(F.substring(d, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
        return F.concat(
            F.substring(d, 1, 8), F.lit("-"), F.substring(d, 9, 4), F.lit("-5"), F.substring(d, 14, 3),
            F.lit("-"), variant, F.substring(d, 18, 3), F.lit("-"), F.substring(d, 21, 12),
        )

    # A one-element transform binds the digest once, so SHA-1 runs once per key.
    return F.element_at(F.transform(F.array(digest), layout), 1)
