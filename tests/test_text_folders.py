"""Statistics over whole folders of plain text files."""

import pytest

from rankstats.plans.files import folder_correlation, folder_median


def _files(folder, *texts):
    for k, text in enumerate(texts):
        with open(f"{folder}/part{k}.txt", "w", newline="") as f:
            f.write(text)


def test_median_of_all_files(spark, scratch_dir):
    _files(scratch_dir, "3\r\n 1 \nword\n", "10\rnan\n\n2")
    assert folder_median(spark, scratch_dir).collect() == [(4, 2.5)]


def test_correlation_of_all_files(spark, scratch_dir):
    _files(scratch_dir, "1\t1\n2\t3\nno pair\n", "3\t2\n4\tx\n4\t4\n")
    row = folder_correlation(spark, scratch_dir).first()
    assert (row.n, row.concordant, row.discordant, row.tied_x, row.tied_y, row.tied_xy) == (4, 5, 1, 0, 0, 0)
    assert (row.rho, row.rho_tie_corrected, row.tau_a, row.tau_b) == pytest.approx((0.8, 0.8, 4 / 6, 4 / 6))


def test_folder_without_numbers(spark, scratch_dir):
    _files(scratch_dir, "none\n")
    assert folder_median(spark, scratch_dir).collect() == [(0, None)]
    row = folder_correlation(spark, scratch_dir).first()
    assert row.n == row.concordant == 0 and row.rho is None and row.tau_b is None
