SELECT * FROM ${sampled_demand_pairs}
