"""Persists an inferred schema between runs, together with the list of files it was inferred from."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tremorlake.operators.learned_schema import MAX_FIELDS, FieldType, InferredSchema
from tremorlake.sources.files import FileSystemClient, list_input_paths, literal_path

log = logging.getLogger(__name__)


def update_schema(
    lines_df: DataFrame,
    path: str,
    parent_fields: Sequence[str] = (),
    max_fields: int = MAX_FIELDS,
) -> InferredSchema:
    """Evolve and return the schema stored at ``path``, reading only the unprocessed input files of ``lines_df``.

    Each schema version is stored in the same metadata file as its input file list, so a crash can't mark a file as
    processed while losing its fields.
    """
    spark = lines_df.sparkSession
    fs = FileSystemClient(lines_df.sparkSession, path)
    versions = [fs.read_note(f"{path}/{name}") for name in fs.names(path)]
    schema = _deserialize_schema(versions[-1]) if versions else InferredSchema()
    if new_files := sorted(
        set(list_input_paths(lines_df)).difference(
            *(version["files"] for version in versions)
        )
    ):
        schema = schema.learn(
            spark.read.text(list(map(literal_path, new_files))).toDF("line"),
            parent_fields,
            max_fields,
        )
        fields = [
            (*field_key, field_type.name.lower())
            for field_key, field_type in schema.members.items()
        ]
        fs.add_note(
            path,
            {"members": fields, "has_others": schema.has_others, "files": new_files},
        )
    log.info(
        "learned from %d new files; %s has %d members",
        len(new_files),
        path,
        len(schema.members),
    )
    return schema


def _deserialize_schema(metadata: dict) -> InferredSchema:
    fields = {
        (parent, name): FieldType[type_name.upper()]
        for parent, name, type_name in metadata["members"]
    }
    return InferredSchema(fields, metadata["has_others"])
