SELECT * FROM ${feature_matrix} WHERE trainset = 1
