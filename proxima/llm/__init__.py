"""Operators for preparing language-model training data: documents, web pages,
conversations and benchmark texts in, filtered, de-duplicated, tokenised or
formatted texts out. Nothing else in the library imports this subpackage."""
