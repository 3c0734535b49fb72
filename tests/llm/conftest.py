import pyarrow.parquet as pq
import pytest

# Names the operators use for output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "_key",
    "_found",
    "_fields",
    "digest",
    "key",
    "id",
    "node",
    "row",
    "document",
    "n_words",
    "a.b",
]


@pytest.fixture
def documents_of(frame):
    """Return a factory for document DataFrames with extra columns to test name collisions. IDs default to 0, 1, ..."""

    def create_documents(texts, ids=None):
        schema = ", ".join(
            [
                "doc_id long",
                "text string",
                *(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES),
            ]
        )
        return frame(
            schema,
            *(
                (*row, *CONFLICTING_COLUMN_NAMES)
                for row in zip(ids or range(len(texts)), texts)
            ),
        )

    return create_documents


@pytest.fixture(scope="session")
def given(shop_sources):
    """Return a function that reads a source table as a list of dictionaries."""
    return lambda name: pq.read_table(f"{shop_sources}/{name}.parquet").to_pylist()
