"""Document text plans: word counts and text size over ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlake.operators.text import total_text_length, word_count

__all__ = ["document_word_count", "document_text_length"]


def document_word_count(documents: DataFrame) -> DataFrame:
    return word_count(documents.select("text"), "text")


def document_text_length(documents: DataFrame) -> DataFrame:
    return total_text_length(documents.select("text"), "text")

