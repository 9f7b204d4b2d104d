"""Rows that every operator on documents must take: nulls, empty and very long
texts, repeated rows and keys, and an extra column. All of it is made up."""

LONG = "one two three four five six seven eight nine ten " * 4000
ODD = [
    (None, None, None, None, 1),
    (1, None, "en", "a", 2),
    (2, "", "en", "a", 3),
    (2, "", "en", "a", 3),
    (3, " \n\t ", None, "a", 4),
    (4, "Grüße 漢字 🎉 it's 42%", "de", None, 5),
    (4, "another text under the same id", "en", "b", 6),
    (5, LONG, "en", "b", 7),
    (None, "a text without an id", "en", "b", 8),
]
SCHEMA = "doc_id long, text string, lang string, source string, metrics long"


def odd_documents(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
