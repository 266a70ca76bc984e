SELECT * FROM ${build_feature_matrix}
