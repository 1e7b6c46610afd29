from fleetscope.session import run_folder, shared_root


def test_run_folders_are_new_and_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b
    assert a.startswith(root) and b.startswith(root)
