"""Jobs for the banking feeds: accounts and ledger, statement lines, customer profiles, loan applications and audits."""
