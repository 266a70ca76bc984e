-- The matrix with one row per function and feature.
UNPIVOT (
    SELECT hashfunction, label, COLUMNS(* EXCLUDE (hashfunction, label))::DOUBLE
    FROM ${build_feature_matrix}
)
ON COLUMNS(* EXCLUDE (hashfunction, label)) INTO NAME feature VALUE value
