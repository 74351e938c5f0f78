SELECT * EXCLUDE (kind) FROM {{sparse_product_records}} WHERE kind = 'pos_create'
