-- The active scan config, typed, with its category.
WITH {config_ctes}
SELECT code, own_material_id, other_material_id, cutoff, category_id FROM config
