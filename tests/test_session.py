"""Session helpers: sizing settings and the shared work folder."""

from __future__ import annotations

from marketlake.session import checkpoint_root, fresh_dir, scale_conf


def test_scale_conf_sizes_partitions():
    small = scale_conf(10 * 1024 ** 3, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "40"           # 10 GiB / 256 MiB
    assert scale_conf(1024 ** 2, cores=8)["spark.sql.shuffle.partitions"] == "16"   # two per core at least
    big = scale_conf(100 * 1024 ** 4, cores=8000)
    assert big["spark.sql.shuffle.partitions"] == "100000"         # capped
    assert big["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == str(256 * 1024 ** 2)


def test_work_folders_come_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = fresh_dir(spark, "report"), fresh_dir(spark, "report")
    assert a != b and a.startswith(f"{root}/marketlake/report/")
