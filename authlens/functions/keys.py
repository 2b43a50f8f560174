"""Report keys and labels built by concatenation.

``concat`` is used on purpose: a null part makes the whole key null
rather than silently disappearing as it would with ``concat_ws``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def access_key(user: Column | str, host: Column | str) -> Column:
    """``[user-host]``: one account using one source machine."""
    return F.concat(F.lit("["), _col(user), F.lit("-"), _col(host), F.lit("]"))


def pair_label(left: Column | str, right: Column | str) -> Column:
    """``left-right``.  Different pairs can share a label (``a-b,c`` and ``a,b-c``)."""
    return F.concat(_col(left), F.lit("-"), _col(right))
