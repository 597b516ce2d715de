"""Names that people write in several ways."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The characters that Unicode calls white space.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def folded_name(name: str | None) -> str | None:
    """What all spellings of a name share: composed, in lower case, single spaces, none at the ends."""
    return None if name is None else WHITE_SPACE.sub(" ", unicodedata.normalize("NFC", name).lower()).strip(" ")


@F.pandas_udf(StringType())
def folded(names: pd.Series) -> pd.Series:
    """``folded_name`` of a column; ship the package to the workers before using it."""
    return names.map(folded_name)
