"""Rename-based and marker-based protocols for atomically committing a labelled output part."""

import re
import uuid

from pyspark.sql import SparkSession

from txmetrics import files

COMMIT_SETTING = "spark.txmetrics.commit"
# File systems where a directory rename is a non-atomic, file-by-file copy.
OBJECT_STORES = frozenset({"cosn", "gs", "oss", "s3", "s3a", "s3n", "wasb", "wasbs"})

Label = str | int


class RenameCommitter:
    """Commits a part by renaming its hidden staging directory to `<prefix><label>`."""

    def __init__(self, spark: SparkSession, path: str, prefix: str):
        self.base = path
        self._spark = spark
        self._prefix = prefix
        self._own = files.ManagedFolders(spark)

    def finished(self) -> dict[str, str]:
        """Return the path of every committed part, keyed by label."""
        names = files.list_names(self._spark, self.base, f"{self._prefix or '[^_.]'}*")
        return {
            name.removeprefix(self._prefix): f"{self.base}/{name}" for name in names
        }

    def find(self, label: Label) -> str | None:
        """Return the path of a part, or None if it is not committed."""
        return (
            self._folder(label)
            if files.exists(self._spark, self._folder(label))
            else None
        )

    def new_attempt(self) -> str:
        """Return a unique staging path that is hidden from readers."""
        return f"{self.base}/_staging-{uuid.uuid4().hex}"

    def commit(self, attempt_path: str, label: Label) -> None:
        """Commit the data at `attempt_path` as the part `label`."""
        files.rename(self._spark, attempt_path, self._folder(label))
        self._own.note(self._folder(label))

    def discard(self, label: Label, subfolder: str | None) -> bool:
        """Delete a part or one of its subfolders, only if this instance committed it."""
        return self._own.remove(self._folder(label), subfolder)

    def _folder(self, label: Label) -> str:
        return f"{self.base}/{self._prefix}{_validate_label(label)}"


class MarkerCommitter:
    """Commits a part in place by creating an empty marker file.

    The data is in `_attempts/<prefix><id>` and the marker is `_commits/<label>@<prefix><id>`.
    Creating a single file is atomic on every store, regardless of the size of the part.
    """

    def __init__(self, spark: SparkSession, path: str, prefix: str):
        self.base = f"{path}/_attempts"
        self._markers = f"{path}/_commits"
        self._spark = spark
        self._prefix = prefix
        self._own = files.ManagedFolders(spark)

    def finished(self) -> dict[str, str]:
        """Return the path of every committed part, keyed by label."""
        return self._marked("*")

    def find(self, label: Label) -> str | None:
        """Return the path of a part, or None if it is not committed."""
        return self._marked(_validate_label(label)).get(str(label))

    def new_attempt(self) -> str:
        """Return a unique staging path that is hidden from readers."""
        return f"{self.base}/{self._prefix}{uuid.uuid4().hex}"

    def commit(self, attempt_path: str, label: Label) -> None:
        """Commit the data at `attempt_path` as the part `label`."""
        files.make_empty_file(self._spark, self._marker(attempt_path, label))
        self._own.note(self._marker(attempt_path, label))
        self._own.note(attempt_path)

    def discard(self, label: Label, subfolder: str | None) -> bool:
        """Delete a part or one of its subfolders, only if this instance committed it."""
        if (attempt_path := self.find(label)) is None:
            return False
        if not subfolder:
            self._own.remove(self._marker(attempt_path, label))
        return self._own.remove(attempt_path, subfolder)

    def _marker(self, attempt_path: str, label: Label) -> str:
        return f"{self._markers}/{_validate_label(label)}@{attempt_path.rpartition('/')[2]}"

    def _marked(self, label_glob: str) -> dict[str, str]:
        """Map matching labels to committed paths, keeping one attempt per label if writers raced."""
        markers = files.list_names(self._spark, self._markers, f"{label_glob}@*")
        return {
            label: f"{self.base}/{name}"
            for label, name in (x.split("@") for x in markers)
        }


def get_committer(
    spark: SparkSession, path: str, prefix: str = ""
) -> RenameCommitter | MarkerCommitter:
    """Return the committer for `path`. An existing output keeps its commit protocol.

    A new output follows `COMMIT_SETTING`, which defaults to markers on object stores only.
    """
    default = "marker" if files.scheme(spark, path) in OBJECT_STORES else "rename"
    protocol = spark.conf.get(COMMIT_SETTING, default)
    if protocol not in ("marker", "rename"):
        raise ValueError(f"{COMMIT_SETTING} must be 'marker' or 'rename': {protocol!r}")
    rename_committer = RenameCommitter(spark, path, prefix)
    marker_committer = MarkerCommitter(spark, path, prefix)
    if files.exists(spark, marker_committer.base) or (
        protocol == "marker" and not rename_committer.finished()
    ):
        return marker_committer
    return rename_committer


def _validate_label(label: Label) -> str:
    if not re.fullmatch(r"[\w.-]+", str(label), re.ASCII):
        raise ValueError(
            f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
        )
    return str(label)
