"""Persistent vector search index over silver narratives."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaintlake.models.latent_encoder import LatentEncoder
from plaintlake.models.store import load_model, save_model
from plaintlake.operators.gold import retrieval_source
from plaintlake.operators.ordering import number_sorted_rows, sort_by_range
from plaintlake.operators.skew import broadcast_if_small, repartition_to_cores
from plaintlake.retrieval.chunking import Chunking
from plaintlake.retrieval.encoders import (
    Encoder,
    HashingEncoder,
    OnnxSentenceEncoder,
    embed,
)
from plaintlake.retrieval.search import (
    HIT_METADATA,
    encode_questions,
    filtered_search,
    find_nearest_chunks,
)
from plaintlake.schemas import CHUNK_METADATA, TEXTUAL
from plaintlake.session import materialize
from plaintlake.sources.filesystem import TaskStorageConfig
from plaintlake.sources.lake import REVISED_AT, Lake

_SILVER_VERSION_KEY = "silver_version"
_FILTER_TYPES = {
    "company": "string",
    "product": "string",
    "created_from": "timestamp",
    "created_before": "timestamp",
}


@dataclass(frozen=True)
class ChunkIndex:
    """Search index storing a unit vector and eight metadata columns per chunk, but not the chunk text.

    Vectors and metadata share one Parquet table, so they stay in sync and either can be read alone at no
    extra cost. Within each appended batch, ``vector_id`` is assigned newest document first.
    """

    lake: Lake
    encoder: Encoder = HashingEncoder()
    chunking: Chunking = Chunking()
    batch_size: int = 256

    @classmethod
    def as_stored(cls, lake: Lake) -> ChunkIndex:
        """Load the index with its stored encoder and chunking settings, or the defaults if no index exists yet."""
        properties = lake.chunk_index.snapshot().notes
        if "encoder" not in properties:
            return cls(lake)
        match properties["encoder"].split(":", 2):
            case [HashingEncoder.name]:
                encoder = HashingEncoder(properties["width"])
            case [OnnxSentenceEncoder.KIND, max_tokens, folder]:
                encoder = OnnxSentenceEncoder(
                    folder,
                    properties["width"],
                    int(max_tokens),
                    TaskStorageConfig.of(lake.spark),
                )
            case [LatentEncoder.KIND, digest]:
                encoder = load_model(
                    lake, f"{LatentEncoder.KIND}-{digest}", LatentEncoder
                )
            case _:
                raise ValueError(
                    f"the index needs your own encoder {properties['encoder']}"
                )
        return cls(lake, encoder, Chunking(**properties["chunking"]))

    def with_learned_encoder(self, textual: DataFrame | None = None) -> ChunkIndex:
        """Train an encoder on the narratives and save it to the lake. The returned index needs a ``rebuild``."""
        encoder = LatentEncoder.fit(
            repartition_to_cores(self._narratives(textual).select("text"))
        )
        save_model(self.lake, encoder.name.replace(":", "-"), encoder)
        return replace(self, encoder=encoder)

    def read(self) -> DataFrame:
        return self.lake.chunk_index.read()

    def vectors(self) -> DataFrame:
        return self.read().select("doc_id", "chunk_id", "vector_id", "embedding")

    def metadata(self) -> DataFrame:
        return self.read().select(CHUNK_METADATA.columns)

    def size(self) -> int:
        """Return the number of stored vectors, which is also the next ``vector_id``."""
        return self.lake.chunk_index.snapshot().notes.get("vectors", 0)

    def rebuild(self, textual: DataFrame | None = None) -> None:
        """Rebuild the index from ``textual``, which defaults to the lake's silver narratives."""
        snapshot = self.lake.silver[TEXTUAL].snapshot()
        rows, properties = self._encode(
            self._narratives(textual, snapshot.folders), first_id=0
        )
        self.lake.chunk_index.replace(
            rows,
            {
                **properties,
                _SILVER_VERSION_KEY: snapshot.version if textual is None else None,
            },
        )

    def extend(
        self, textual: DataFrame | None = None, until: int | None = None
    ) -> None:
        """Encode and append unindexed narratives from ``textual``, or from silver by default.

        The index checkpoints the last indexed silver version and reads only rows appended since, up to version
        ``until``. If those rows are no longer stored separately, it falls back to an anti-join on the keys.
        In the rare case that a promotion has updated existing text or its metadata, the index is rebuilt.
        """
        silver = self.lake.silver[TEXTUAL]
        indexed_keys = (
            self.read()
            .filter("chunk_id = 0")
            .select(F.col("doc_id").alias("feedback_key"))
        )
        if textual is not None:
            return self._append(
                textual.join(indexed_keys, "feedback_key", "left_anti"), None
            )
        snapshot = silver.snapshot()
        indexed_version = self.lake.chunk_index.snapshot().notes.get(
            _SILVER_VERSION_KEY
        )
        if snapshot.notes.get(REVISED_AT, 0) > (indexed_version or 0):
            return self.rebuild()
        if indexed_version is None and not self.size():
            indexed_version = 0
        until = until or snapshot.version
        new_rows = (
            None
            if indexed_version is None
            else silver.appended_between(indexed_version, until)
        )
        if new_rows is None:
            # Most of silver is already indexed, so find the new keys first to avoid shuffling the text.
            narratives = silver.read(snapshot.folders)
            new_keys = materialize(
                narratives.select("feedback_key").join(
                    indexed_keys, "feedback_key", "left_anti"
                )
            )
            self._append(
                narratives.join(
                    broadcast_if_small(new_keys), "feedback_key", "left_semi"
                ),
                snapshot.version,
            )
        elif until > indexed_version:
            self._append(new_rows, until)

    def _append(self, textual: DataFrame, indexed_version: int | None) -> None:
        self._check_settings()
        rows, properties = self._encode(textual, first_id=self.size())
        self.lake.chunk_index.append(
            rows, {**properties, _SILVER_VERSION_KEY: indexed_version}
        )

    def search(
        self, requests: DataFrame, k: int = 10, use_filters: bool = False
    ) -> DataFrame:
        """Return the top ``k`` chunks, with their metadata, for each ``request_id`` and ``query_text``.

        ``use_filters`` applies any of the ``company``, ``product``, ``created_from`` and ``created_before``
        filters present in the requests.
        """
        self._check_settings()
        queries = encode_questions(requests, self.encoder)
        chunks = self.read().select("doc_id", "chunk_id", *HIT_METADATA, "embedding")
        if not use_filters:
            return find_nearest_chunks(chunks, queries, k, already_unit=True)
        missing_cols = {
            name: F.lit(None).cast(dtype)
            for name, dtype in _FILTER_TYPES.items()
            if name not in requests.columns
        }
        filters = requests.withColumns(missing_cols).select(
            "request_id", *_FILTER_TYPES
        )
        return filtered_search(
            chunks, queries.join(filters, "request_id"), k, already_unit=True
        )

    def _narratives(
        self, textual: DataFrame | None, folders: list[str] | None = None
    ) -> DataFrame:
        return self.lake.silver[TEXTUAL].read(folders) if textual is None else textual

    def _encode(self, textual: DataFrame, first_id: int) -> tuple[DataFrame, dict]:
        """Chunk and embed narratives, returning the index rows and the table properties to store with them.

        IDs are assigned before encoding, so the only shuffle moves text rather than the larger vectors.
        Shuffling by section distributes a very long narrative across several tasks.
        """
        sections = self.chunking.sections(
            retrieval_source(textual).withColumnRenamed("feedback_key", "doc_id")
        )
        sorted_sections = sort_by_range(
            sections, [F.desc("created_at"), "doc_id", "first_chunk_id"]
        )
        chunks, chunk_count = number_sorted_rows(
            self.chunking.chunks_of(sorted_sections), "vector_id", first_id
        )
        rows = embed(
            repartition_to_cores(chunks), "chunk_text", self.encoder, self.batch_size
        )
        return rows, {**self._settings, "vectors": first_id + chunk_count}

    @property
    def _settings(self) -> dict:
        return {
            "encoder": self.encoder.name,
            "width": self.encoder.width,
            "chunking": asdict(self.chunking),
        }

    def _check_settings(self) -> None:
        """Raise ``ValueError`` if the encoder or chunking settings differ from those of the stored index."""
        properties = self.lake.chunk_index.snapshot().notes
        for name, value in self._settings.items():
            if properties.get(name, value) != value:
                raise ValueError(
                    f"the index was built with {name} {properties[name]}, not {value}"
                )
