SELECT * FROM {valuation_index}
