-- Overlapping pairs of active versions.
WITH h AS (SELECT * FROM store_attribute WHERE active)
SELECT a.row_id AS first_row_id, b.row_id AS second_row_id, a.store_id, a.category_id,
       a.attribute_type_id, a.attribute_value AS first_value, b.attribute_value AS second_value,
       a.valid_from AS first_from, a.valid_to AS first_to, b.valid_from AS second_from,
       b.valid_to AS second_to
FROM h a JOIN h b ON a.store_id = b.store_id AND a.category_id = b.category_id
     AND a.attribute_type_id = b.attribute_type_id AND a.row_id < b.row_id
     AND a.valid_from <= b.valid_to AND b.valid_from <= a.valid_to
