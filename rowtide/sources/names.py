"""Patterns for detecting and escaping file names that Spark's readers skip."""

# Matches a path segment that starts with a dot, starts with an underscore and has no equals sign,
# or is still being copied.
HIDDEN_PATH_PATTERN = (
    r"(^|/)(\.[^/]*|_[^/=]*|_(common_)?metadata[^/]*|[^/]*\._COPYING_)(/|$)"
)
# Staging folders, metadata, success markers and checksums that writers create alongside the data.
WRITER_MARKER_PATTERN = (
    r"_staging-[0-9a-f]{32}|_temporary|_spark_metadata|_SUCCESS|\..*\.crc"
)
# Characters to percent-encode so that no name is hidden or parsed as a URI scheme or glob.
UNSAFE_CHAR_PATTERN = r"(?<![^/])[._]|(?<=\.)_|[%:+*?\[\]{}\\]"
