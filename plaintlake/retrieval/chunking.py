"""Split narratives into overlapping chunks for encoding or reading."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Finding a character offset in UTF-8 requires a scan from the start, so long texts are first split into
# sections of this many chunks. This keeps the cost close to linear for very long texts.
_CHUNKS_PER_SECTION = 128


@dataclass(frozen=True)
class Chunking:
    """Chunks of up to ``size`` code points that overlap by ``overlap``, stopping once one reaches the text's end."""

    size: int = 800
    overlap: int = 120

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError("the overlap must be at least 0 and below the chunk size")

    @property
    def stride(self) -> int:
        return self.size - self.overlap

    def count(self, text: Column) -> Column:
        """Return the number of chunks in ``text``, or 0 if it is null or empty."""
        return F.when(text != "", self._count_for(F.length(text))).otherwise(0)

    def span(self, text: Column, first: Column, last: Column) -> Column:
        """Return the substring from the start of chunk ``first`` to the end of chunk ``last``."""
        start = first * self.stride + 1
        length = (last - first) * self.stride + self.size
        return text.substr(start.cast("int"), length.cast("int"))

    def split(self, documents: DataFrame, text_col: str = "body") -> DataFrame:
        """Explode ``text_col`` into chunks with ``chunk_id``, ``start_offset``, ``chunk_chars`` and ``chunk_text``."""
        return self.chunks_of(self.sections(documents, text_col))

    def sections(self, documents: DataFrame, text_col: str = "body") -> DataFrame:
        """Explode ``text_col`` into bounded-size rows, each a ``section`` of whole chunks with ``first_chunk_id``."""
        text = F.col(text_col)
        other_cols = [column for column in documents.columns if column != text_col]
        first_ids = F.sequence(
            F.lit(0), self.count(text) - 1, F.lit(_CHUNKS_PER_SECTION)
        )
        spans = F.transform(
            first_ids,
            lambda first: self.span(text, first, first + (_CHUNKS_PER_SECTION - 1)),
        )
        sections = F.when(
            F.octet_length(text) <= _CHUNKS_PER_SECTION * self.stride, F.array(text)
        ).otherwise(spans)
        exploded = documents.filter(text != "").select(
            *other_cols, F.posexplode(sections).alias("first_chunk_id", "section")
        )
        return exploded.withColumn(
            "first_chunk_id",
            F.col("first_chunk_id").cast("bigint") * _CHUNKS_PER_SECTION,
        )

    def chunks_of(self, sections: DataFrame) -> DataFrame:
        """Explode ``sections`` into chunks, preserving their order."""
        section = F.col("section")
        position = F.col("place")
        other_cols = [
            column
            for column in sections.columns
            if column not in ("first_chunk_id", "section")
        ]
        chunk_id = F.col("first_chunk_id") + position
        return (
            sections.withColumn("section_chars", F.length(section))
            .withColumn(
                "place",
                F.explode(
                    F.sequence(F.lit(0), self._count_for(F.col("section_chars")) - 1)
                ),
            )
            .select(
                *other_cols,
                chunk_id.alias("chunk_id"),
                (chunk_id * self.stride).alias("start_offset"),
                F.least(
                    F.col("section_chars") - position * self.stride, F.lit(self.size)
                ).alias("chunk_chars"),
                self.span(section, position, position).alias("chunk_text"),
            )
        )

    def _count_for(self, num_chars: Column) -> Column:
        return F.greatest(F.lit(1), F.ceil((num_chars - self.overlap) / self.stride))
