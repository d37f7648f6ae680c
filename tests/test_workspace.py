from fundtally.sources.file_system import Folder
from fundtally.workspace import GrowingTable, save, shared_dir, temporary_tables
from tests.compare import rows


def test_temporary_tables_removes_only_tables_saved_in_context(spark):
    retained_df = save(spark.range(2))
    shared_folder = Folder(spark, shared_dir(spark))
    names_before = set(shared_folder.names())
    with temporary_tables():
        checkpoint = GrowingTable()
        for batch_df in (retained_df, save(spark.range(5, 6))):
            checkpoint.add(batch_df)
        assert rows(checkpoint.read()) == [(0,), (1,), (5,)]
    assert set(shared_folder.names()) <= names_before
    assert rows(retained_df) == [(0,), (1,)]
