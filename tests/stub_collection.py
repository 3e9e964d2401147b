"""A collection client over a JSON-lines file, standing in for a database in tests.

Its documents are made up by the tests that use it.
"""

import json


class FileCollection:
    def __init__(self, conn: dict):
        self.path = conn["options"]["stub_path"]

    def _docs(self) -> list[str]:
        try:
            with open(self.path) as f:
                return [line.rstrip("\n") for line in f if line.strip()]
        except FileNotFoundError:
            return []

    def count(self) -> int:
        return len(self._docs())

    def read(self, start: int, end: int):
        yield from self._docs()[start:end]

    def replace_by_id(self, documents: list[str]) -> None:
        docs = self._docs()
        index = {json.dumps(json.loads(d)["_id"], sort_keys=True): i
                 for i, d in enumerate(docs) if "_id" in json.loads(d)}
        for d in documents:
            key = json.dumps(json.loads(d)["_id"], sort_keys=True)
            if key in index:
                docs[index[key]] = d
            else:
                index[key] = len(docs)
                docs.append(d)
        self._save(docs)

    def insert(self, documents: list[str]) -> None:
        self._save(self._docs() + list(documents))

    def _save(self, docs: list[str]) -> None:
        with open(self.path, "w") as f:
            f.write("".join(d + "\n" for d in docs))


def open_collection(conn: dict) -> FileCollection:
    return FileCollection(conn)


def stub_source():
    """The collection data source wired to this stub, shipped to workers by value."""
    import sys

    from pyspark import cloudpickle

    from driftwood.sources.live import DocumentCollectionSource

    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    class StubCollectionSource(DocumentCollectionSource):
        client_factory = staticmethod(open_collection)

        @classmethod
        def name(cls) -> str:
            return "stub-collection"

    return StubCollectionSource
