"""Table definitions of the relational copy: widths, keys and references (no database needed)."""

from __future__ import annotations

from cardwise.sources.jdbc import card_tables_sql


def test_card_table_definitions():
    customers, branches, transactions = card_tables_sql()
    assert customers.startswith("CREATE TABLE customers (ssn INT NOT NULL, first_name VARCHAR(50),")
    assert "cust_state VARCHAR(2)" in customers and "cust_zip VARCHAR(5)" in customers
    assert "cust_phone VARCHAR(15)" in customers and "last_updated TIMESTAMP" in customers
    assert customers.endswith("PRIMARY KEY (ssn))")
    assert "branch_zip VARCHAR(5)" in branches and branches.endswith("PRIMARY KEY (branch_code))")
    assert "timeid VARCHAR(8)" in transactions and "transaction_value DOUBLE" in transactions
    assert "FOREIGN KEY (cust_ssn) REFERENCES customers (ssn)" in transactions
    assert "FOREIGN KEY (branch_code) REFERENCES branches (branch_code)" in transactions
