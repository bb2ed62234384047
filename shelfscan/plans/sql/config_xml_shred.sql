-- Raw Config attributes of every stored document.
WITH {all_config_ctes}
SELECT s.setting_id, s.name, s.active, CAST(t.node_index AS INTEGER) AS node_index,
       t.code, t.own_text, t.other_text, t.cutoff_text
FROM cfg_text t JOIN system_setting s ON s.setting_id = t.setting_id
