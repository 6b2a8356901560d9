"""Readers for the input tables and for folders of release files."""

from fleetlens.sources.tables import (
    SCHEMAS,
    api_responses,
    artifact_digests,
    artifact_files,
    host_reports,
    install_reports,
    read_table,
    stream_path,
    stream_table,
)

__all__ = [
    "SCHEMAS",
    "api_responses",
    "artifact_digests",
    "artifact_files",
    "host_reports",
    "install_reports",
    "read_table",
    "stream_path",
    "stream_table",
]
