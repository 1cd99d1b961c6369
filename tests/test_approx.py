"""The approximate distinct count stays within its stated error of the exact count."""

from ledgerline.plans import alerts


def test_approx_acceptors_within_bounds(spark, data_root):
    for folder in ("sf0.1", "odd"):
        tables = f"{data_root}/{folder}"
        exact = {r.providerid: r.distinct_acceptors
                 for r in alerts.provider_metrics(spark, tables).collect()}
        approx = {r.providerid: r.approx_acceptors
                  for r in alerts.approx_distinct_acceptors(spark, tables).collect()}
        assert approx.keys() == exact.keys()
        close = sum(abs(approx[p] - n) <= max(1, 0.05 * n) for p, n in exact.items())
        assert close >= 0.99 * len(exact)
        assert all(abs(approx[p] - n) <= 0.15 * n + 1 for p, n in exact.items())


def test_approx_does_not_depend_on_splits(spark, data_root):
    from ledgerline.operators.alerts import approx_distinct_acceptors
    from ledgerline.sources.tables import read_table
    txns = read_table(spark, f"{data_root}/sf0.01", "vcc_activity")
    a = {r.providerid: r.approx_acceptors for r in approx_distinct_acceptors(txns).collect()}
    b = {r.providerid: r.approx_acceptors
         for r in approx_distinct_acceptors(txns.repartition(13)).collect()}
    assert a == b
