"""Text normalisation.

Edge spaces are the Unicode space separators (category Zs): the ASCII space,
the no-break space, the ideographic space and the typographic spaces.  Tabs
and line breaks are not spaces here and stay in place.  ``btrim`` with an
explicit character set keeps the work inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode space separators (general category Zs).
UNICODE_SPACES = (
    "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing Unicode spaces; keep tabs."""
    return F.btrim(_col(c), F.lit(UNICODE_SPACES))


def clean_lower(c: str | Column) -> Column:
    """Strip edge spaces, then lower-case."""
    return F.lower(strip_spaces(c))


def clean_upper(c: str | Column) -> Column:
    """Strip edge spaces, then upper-case."""
    return F.upper(strip_spaces(c))
