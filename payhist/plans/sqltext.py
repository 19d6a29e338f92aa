"""Reference SQL fragments (DuckDB dialect) shared by the queries' reference SQL.

Each query that has a reference statement states it as a top-level constant
beside the query's code; the statements read the raw tables registered as
views under their table names and restate the job declaratively.  Tests run
them with DuckDB over the same Parquet files and compare results.
"""

from __future__ import annotations

from payhist import columns as C

# Double columns of the payment table that the reference statements read.
TX_DOUBLES = (
    ["TransactionAmt", "card2", "card3", "card5", "addr1", "addr2", "dist1"]
    + [f"C{i}" for i in range(1, 15)] + [f"D{i}" for i in range(1, 5)] + [f"V{i}" for i in range(1, 25)]
)
TX_OTHERS = ["TransactionID", "isFraud", "TransactionDT", "ProductCD", "card1", "card4", "card6",
             "P_emaildomain", "R_emaildomain"] + [f"M{i}" for i in range(1, 7)]
ID_DOUBLES = ["id_01", "id_02", "id_05"]
ID_OTHERS = ["id_12", "id_15", "id_30", "id_31", "id_33", "DeviceType", "DeviceInfo"]


def nn(c: str) -> str:
    """NaN read as NULL."""
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def render_double(c: str) -> str:
    """Key text of a double part: whole numbers with one decimal."""
    return (f"CASE WHEN {c} = floor({c}) AND abs({c}) < 1e15 "
            f"THEN CAST(CAST({c} AS BIGINT) AS VARCHAR) || '.0' ELSE CAST({c} AS VARCHAR) END")


TX_CLEAN = "SELECT " + ", ".join(TX_OTHERS + [f"{nn(c)} AS {c}" for c in TX_DOUBLES]) + " FROM transactions"
ID_CLEAN = ("SELECT TransactionID, " + ", ".join(ID_OTHERS + [f"{nn(c)} AS {c}" for c in ID_DOUBLES])
            + " FROM identity_info")

FILLED_PARTS = (
    "coalesce(card1, -1) AS f_card1, coalesce(card2, -1.0) AS f_card2, coalesce(card3, -1.0) AS f_card3, "
    f"coalesce(card4, '{C.UNKNOWN}') AS f_card4, coalesce(card5, -1.0) AS f_card5, "
    f"coalesce(card6, '{C.UNKNOWN}') AS f_card6, coalesce(addr1, -1.0) AS f_addr1, "
    f"coalesce(addr2, -1.0) AS f_addr2, coalesce(P_emaildomain, '{C.UNKNOWN}') AS f_P_emaildomain"
)

CLIENT_KEY = (
    "CAST(f_card1 AS VARCHAR) || '-' || " + render_double("f_card2") + " || '-' || " + render_double("f_card3")
    + " || '-' || f_card4 || '-' || " + render_double("f_card5") + " || '-' || f_card6 || '-' || "
    + render_double("f_addr1") + " || '-' || " + render_double("f_addr2") + " || '-' || f_P_emaildomain"
)

# CTEs: tx (payments, NaN as NULL), ident, cut (cutoffs), joined, keyed, prepared (timed rows with split).
PREPARED_CTES = f"""
tx AS ({TX_CLEAN}),
ident AS ({ID_CLEAN}),
cut AS (
  SELECT CAST(min(TransactionDT) AS DOUBLE) AS mn, CAST(max(TransactionDT) AS DOUBLE) AS mx,
         CAST(min(TransactionDT) AS DOUBLE) + (CAST(max(TransactionDT) AS DOUBLE) - CAST(min(TransactionDT) AS DOUBLE)) * CAST(0.7 AS DOUBLE) AS val_cut,
         CAST(min(TransactionDT) AS DOUBLE) + (CAST(max(TransactionDT) AS DOUBLE) - CAST(min(TransactionDT) AS DOUBLE)) * CAST(0.85 AS DOUBLE) AS test_cut
  FROM tx WHERE TransactionDT IS NOT NULL),
joined AS (
  SELECT tx.*, {", ".join(f"ident.{c}" for c in ID_OTHERS + ID_DOUBLES)}
  FROM tx LEFT JOIN ident ON tx.TransactionID = ident.TransactionID),
filled AS (SELECT *, {FILLED_PARTS} FROM joined),
keyed AS (SELECT *, {CLIENT_KEY} AS ClientID FROM filled),
prepared AS (
  SELECT keyed.*, CASE WHEN CAST(TransactionDT AS DOUBLE) <= cut.val_cut THEN 'train'
                       WHEN CAST(TransactionDT AS DOUBLE) <= cut.test_cut THEN 'val' ELSE 'test' END AS split
  FROM keyed, cut WHERE TransactionDT IS NOT NULL)
"""
