SELECT unnest(['delivery_to_order', 'invoice_to_delivery']) AS link_type,
    unnest([do_number, invoice_number]) AS from_number,
    unnest([so_number, invoice_number]) AS to_number, sales_date, branch_id
FROM {{numbered_store_days}}
