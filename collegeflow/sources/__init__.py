"""Input schemas, file readers and writers, and the shared work folder."""

from collegeflow.sources.files import (
    AVRO_PROVIDER,
    input_path,
    read_input,
    read_source,
    write_exchange,
    write_sink,
)
from collegeflow.sources.schemas import (
    ADMISSIONS_EXPORT_HEADERS,
    ADMISSIONS_WORKING_NAMES,
    APPLICANT_SCORES_SCHEMA,
    COLLEGE_ADMISSIONS_SCHEMA,
    COLLEGE_DATA_SCHEMA,
    INPUT_SCHEMAS,
    SAT_BANDS,
    WORLD_RANKINGS_SCHEMA,
)
from collegeflow.sources.workspace import cut_lineage, fresh_folder, publish_table, shared_root, stored, table_path

__all__ = [
    "ADMISSIONS_EXPORT_HEADERS",
    "ADMISSIONS_WORKING_NAMES",
    "APPLICANT_SCORES_SCHEMA",
    "AVRO_PROVIDER",
    "COLLEGE_ADMISSIONS_SCHEMA",
    "COLLEGE_DATA_SCHEMA",
    "INPUT_SCHEMAS",
    "SAT_BANDS",
    "WORLD_RANKINGS_SCHEMA",
    "cut_lineage",
    "fresh_folder",
    "input_path",
    "publish_table",
    "read_input",
    "read_source",
    "shared_root",
    "stored",
    "table_path",
    "write_exchange",
    "write_sink",
]
