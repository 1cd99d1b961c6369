-- Newest delivered record of each contact against the CRM's copy.
WITH n AS (
  SELECT * FROM contact_outbox
  QUALIFY row_number() OVER (PARTITION BY contactid ORDER BY update_id DESC) = 1
), c AS (
  SELECT update_id, row_cre_dt, coalesce(response_status <> 200, true)
         OR (coalesce(regexp_matches(response_json, '^\s*\{') AND json_valid(response_json), false)
             AND coalesce(CASE WHEN json_valid(response_json) AND response_json <> '' THEN
                            json_extract(response_json, '$.success')::VARCHAR END <> 'true', true)
            ) AS failed
  FROM api_audit_log WHERE update_id IS NOT NULL
), s AS (
  SELECT update_id, bool_or(coalesce(failed, false)) AS last_failed
  FROM (SELECT *, rank() OVER (PARTITION BY update_id ORDER BY row_cre_dt DESC) AS r FROM c)
  WHERE r = 1 GROUP BY 1
)
SELECT n.contactid, n.update_id, r.id IS NOT NULL AS in_crm,
  CASE WHEN r.id IS NOT NULL THEN list_filter([
    CASE WHEN n.mkt_decision_type IS NOT NULL AND n.mkt_decision_type <> coalesce(r.mkt_decision_type__c, '') THEN 'mkt_decision_type' END,
    CASE WHEN n.mkt_department IS NOT NULL AND n.mkt_department <> coalesce(r.mkt_department__c, '') THEN 'mkt_department' END,
    CASE WHEN n.mkt_email IS NOT NULL AND n.mkt_email <> coalesce(r.mkt_email__c, '') THEN 'mkt_email' END,
    CASE WHEN n.mkt_enrichment_id_c IS NOT NULL AND n.mkt_enrichment_id_c <> coalesce(r.mkt_enrichment_id__c, '') THEN 'mkt_enrichment_id_c' END,
    CASE WHEN n.mkt_job_function IS NOT NULL AND n.mkt_job_function <> coalesce(r.mkt_job_function__c, '') THEN 'mkt_job_function' END,
    CASE WHEN n.mkt_management_hierarchy IS NOT NULL AND n.mkt_management_hierarchy <> coalesce(r.mkt_management_hierarchy__c, '') THEN 'mkt_management_hierarchy' END,
    CASE WHEN n.mkt_prediction_a IS NOT NULL AND n.mkt_prediction_a <> coalesce(r.mkt_prediction_a__c, '') THEN 'mkt_prediction_a' END,
    CASE WHEN n.mkt_prediction_b IS NOT NULL AND n.mkt_prediction_b <> coalesce(r.mkt_prediction_b__c, '') THEN 'mkt_prediction_b' END,
    CASE WHEN n.mkt_prediction_c IS NOT NULL AND n.mkt_prediction_c <> coalesce(r.mkt_prediction_c__c, '') THEN 'mkt_prediction_c' END,
    CASE WHEN n.mkt_prediction_d IS NOT NULL AND n.mkt_prediction_d <> coalesce(r.mkt_prediction_d__c, '') THEN 'mkt_prediction_d' END,
    CASE WHEN n.mkt_primary_contact IS NOT NULL AND n.mkt_primary_contact <> coalesce(r.mkt_primary_contact__c, '') THEN 'mkt_primary_contact' END,
    CASE WHEN n.mkt_segmentation_a IS NOT NULL AND n.mkt_segmentation_a <> coalesce(r.mkt_segmentation_a__c, '') THEN 'mkt_segmentation_a' END,
    CASE WHEN n.mkt_segmentation_b IS NOT NULL AND n.mkt_segmentation_b <> coalesce(r.mkt_segmentation_b__c, '') THEN 'mkt_segmentation_b' END,
    CASE WHEN n.mkt_segmentation_c IS NOT NULL AND n.mkt_segmentation_c <> coalesce(r.mkt_segmentation_c__c, '') THEN 'mkt_segmentation_c' END,
    CASE WHEN n.mkt_segmentation_d IS NOT NULL AND n.mkt_segmentation_d <> coalesce(r.mkt_segmentation_d__c, '') THEN 'mkt_segmentation_d' END,
    CASE WHEN n.mkt_title IS NOT NULL AND n.mkt_title <> coalesce(r.mkt_title__c, '') THEN 'mkt_title' END,
    CASE WHEN n.mkt_title_hierarchy IS NOT NULL AND n.mkt_title_hierarchy <> coalesce(r.mkt_title_hierarchy__c, '') THEN 'mkt_title_hierarchy' END], lambda x: x IS NOT NULL) END AS not_applied,
  CASE WHEN r.id IS NOT NULL THEN list_filter([
    CASE WHEN n.mkt_decision_type IS NULL AND r.mkt_decision_type__c <> '' THEN 'mkt_decision_type' END,
    CASE WHEN n.mkt_department IS NULL AND r.mkt_department__c <> '' THEN 'mkt_department' END,
    CASE WHEN n.mkt_email IS NULL AND r.mkt_email__c <> '' THEN 'mkt_email' END,
    CASE WHEN n.mkt_enrichment_id_c IS NULL AND r.mkt_enrichment_id__c <> '' THEN 'mkt_enrichment_id_c' END,
    CASE WHEN n.mkt_job_function IS NULL AND r.mkt_job_function__c <> '' THEN 'mkt_job_function' END,
    CASE WHEN n.mkt_management_hierarchy IS NULL AND r.mkt_management_hierarchy__c <> '' THEN 'mkt_management_hierarchy' END,
    CASE WHEN n.mkt_prediction_a IS NULL AND r.mkt_prediction_a__c <> '' THEN 'mkt_prediction_a' END,
    CASE WHEN n.mkt_prediction_b IS NULL AND r.mkt_prediction_b__c <> '' THEN 'mkt_prediction_b' END,
    CASE WHEN n.mkt_prediction_c IS NULL AND r.mkt_prediction_c__c <> '' THEN 'mkt_prediction_c' END,
    CASE WHEN n.mkt_prediction_d IS NULL AND r.mkt_prediction_d__c <> '' THEN 'mkt_prediction_d' END,
    CASE WHEN n.mkt_primary_contact IS NULL AND r.mkt_primary_contact__c <> '' THEN 'mkt_primary_contact' END,
    CASE WHEN n.mkt_segmentation_a IS NULL AND r.mkt_segmentation_a__c <> '' THEN 'mkt_segmentation_a' END,
    CASE WHEN n.mkt_segmentation_b IS NULL AND r.mkt_segmentation_b__c <> '' THEN 'mkt_segmentation_b' END,
    CASE WHEN n.mkt_segmentation_c IS NULL AND r.mkt_segmentation_c__c <> '' THEN 'mkt_segmentation_c' END,
    CASE WHEN n.mkt_segmentation_d IS NULL AND r.mkt_segmentation_d__c <> '' THEN 'mkt_segmentation_d' END,
    CASE WHEN n.mkt_title IS NULL AND r.mkt_title__c <> '' THEN 'mkt_title' END,
    CASE WHEN n.mkt_title_hierarchy IS NULL AND r.mkt_title_hierarchy__c <> '' THEN 'mkt_title_hierarchy' END], lambda x: x IS NOT NULL) END AS not_cleared
FROM n JOIN s USING (update_id) LEFT JOIN crm_contact r ON r.id = n.contactid
WHERE NOT last_failed
