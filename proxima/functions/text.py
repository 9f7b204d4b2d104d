"""Unicode normalisation of names, as a vectorised (Arrow batch) pandas UDF.

Spark SQL has no NFC normalisation or full case folding, so this is the one
place that runs Python per value: ``NFC``, trim white space at both ends,
collapse inner runs of white space to one space, then full case folding. Blank
results become null.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def normalise_name(names: pd.Series) -> pd.Series:
    import re
    import unicodedata

    space = re.compile(r"\s+")

    def one(s):
        if s is None or (isinstance(s, float) and s != s):
            return None
        s = unicodedata.normalize("NFC", s).strip()
        s = space.sub(" ", s).casefold()
        return s or None

    return names.map(one)
