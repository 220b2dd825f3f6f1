from __future__ import annotations

import threading
from itertools import product

from tillflow.streaming.files import HadoopFileSystem


def test_move_all_merges_folders_recursively_with_bounded_thread_count(
    spark, tmp_path, monkeypatch
):
    for root, day, store in product(["staged", "table"], range(20), range(3)):
        folder = tmp_path / root / f"day={day}" / f"store={store + (root == 'staged')}"
        folder.mkdir(parents=True)
        (folder / root).touch()
    fs = HadoopFileSystem(spark, str(tmp_path))
    thread_names = set()

    def spy_move(source: str, target: str) -> None:
        thread_names.add(threading.current_thread().name)
        HadoopFileSystem.move(fs, source, target)

    monkeypatch.setattr(fs, "move", spy_move)
    for _ in range(2):
        fs.move_all([(f"{tmp_path}/staged", f"{tmp_path}/table")])
        assert [
            len(list(tmp_path.glob(f"table/*/*/{name}")))
            for name in ("staged", "table")
        ] == [60, 60]
    assert len(thread_names) <= 16
