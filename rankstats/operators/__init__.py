"""DataFrame-to-DataFrame operators; each works per group given by ``by`` columns."""
