-- Matched contacts of flagged accounts that differ, per attribute, after removing repeated rows.
WITH j AS (
  SELECT DISTINCT c.* FROM contact_matrix c
  JOIN company_matrix m ON c.sf_contact_account_id = m.company_id AND m.mkt_relevant IN ('1', '0')
), d AS (
SELECT 'mkt_email' AS attribute, count(*) FILTER (WHERE coalesce(CAST(c.mkt_email AS VARCHAR), '') <> coalesce(r.mkt_email__c, '')) AS differing, count(*) AS matched FROM j c JOIN crm_contact r ON c.sf_contactid = r.id
UNION ALL
SELECT 'mkt_title' AS attribute, count(*) FILTER (WHERE coalesce(CAST(c.mkt_title AS VARCHAR), '') <> coalesce(r.mkt_title__c, '')) AS differing, count(*) AS matched FROM j c JOIN crm_contact r ON c.sf_contactid = r.id
UNION ALL
SELECT 'mkt_title_hierarchy' AS attribute, count(*) FILTER (WHERE coalesce(CAST(c.mkt_title_hierarchy AS VARCHAR), '') <> coalesce(r.mkt_title_hierarchy__c, '')) AS differing, count(*) AS matched FROM j c JOIN crm_contact r ON c.sf_contactid = r.id
UNION ALL
SELECT 'mkt_management_hierarchy' AS attribute, count(*) FILTER (WHERE coalesce(CAST(c.mkt_management_hierarchy AS VARCHAR), '') <> coalesce(r.mkt_management_hierarchy__c, '')) AS differing, count(*) AS matched FROM j c JOIN crm_contact r ON c.sf_contactid = r.id
UNION ALL
SELECT 'mkt_job_function' AS attribute, count(*) FILTER (WHERE coalesce(CAST(c.mkt_job_function AS VARCHAR), '') <> coalesce(r.mkt_job_function__c, '')) AS differing, count(*) AS matched FROM j c JOIN crm_contact r ON c.sf_contactid = r.id
UNION ALL
SELECT 'mkt_department' AS attribute, count(*) FILTER (WHERE coalesce(CAST(c.mkt_department AS VARCHAR), '') <> coalesce(r.mkt_department__c, '')) AS differing, count(*) AS matched FROM j c JOIN crm_contact r ON c.sf_contactid = r.id
UNION ALL
SELECT 'mkt_decision_type' AS attribute, count(*) FILTER (WHERE coalesce(CAST(c.mkt_decision_type AS VARCHAR), '') <> coalesce(r.mkt_decision_type__c, '')) AS differing, count(*) AS matched FROM j c JOIN crm_contact r ON c.sf_contactid = r.id
UNION ALL
SELECT 'mkt_enrichment_id' AS attribute, count(*) FILTER (WHERE coalesce(CAST(c.mkt_enrichment_id AS VARCHAR), '') <> coalesce(r.mkt_enrichment_id__c, '')) AS differing, count(*) AS matched FROM j c JOIN crm_contact r ON c.sf_contactid = r.id
UNION ALL
SELECT 'mkt_segmentation_a' AS attribute, count(*) FILTER (WHERE coalesce(CAST(c.mkt_segmentation_a AS VARCHAR), '') <> coalesce(r.mkt_segmentation_a__c, '')) AS differing, count(*) AS matched FROM j c JOIN crm_contact r ON c.sf_contactid = r.id
UNION ALL
SELECT 'mkt_segmentation_b' AS attribute, count(*) FILTER (WHERE coalesce(CAST(c.mkt_segmentation_b AS VARCHAR), '') <> coalesce(r.mkt_segmentation_b__c, '')) AS differing, count(*) AS matched FROM j c JOIN crm_contact r ON c.sf_contactid = r.id
UNION ALL
SELECT 'mkt_segmentation_c' AS attribute, count(*) FILTER (WHERE coalesce(CAST(c.mkt_segmentation_c AS VARCHAR), '') <> coalesce(r.mkt_segmentation_c__c, '')) AS differing, count(*) AS matched FROM j c JOIN crm_contact r ON c.sf_contactid = r.id
UNION ALL
SELECT 'mkt_segmentation_d' AS attribute, count(*) FILTER (WHERE coalesce(CAST(c.mkt_segmentation_d AS VARCHAR), '') <> coalesce(r.mkt_segmentation_d__c, '')) AS differing, count(*) AS matched FROM j c JOIN crm_contact r ON c.sf_contactid = r.id
UNION ALL
SELECT 'mkt_prediction_a' AS attribute, count(*) FILTER (WHERE coalesce(CAST(c.mkt_prediction_a AS VARCHAR), '') <> coalesce(r.mkt_prediction_a__c, '')) AS differing, count(*) AS matched FROM j c JOIN crm_contact r ON c.sf_contactid = r.id
UNION ALL
SELECT 'mkt_prediction_b' AS attribute, count(*) FILTER (WHERE coalesce(CAST(c.mkt_prediction_b AS VARCHAR), '') <> coalesce(r.mkt_prediction_b__c, '')) AS differing, count(*) AS matched FROM j c JOIN crm_contact r ON c.sf_contactid = r.id
UNION ALL
SELECT 'mkt_prediction_c' AS attribute, count(*) FILTER (WHERE coalesce(CAST(c.mkt_prediction_c AS VARCHAR), '') <> coalesce(r.mkt_prediction_c__c, '')) AS differing, count(*) AS matched FROM j c JOIN crm_contact r ON c.sf_contactid = r.id
UNION ALL
SELECT 'mkt_prediction_d' AS attribute, count(*) FILTER (WHERE coalesce(CAST(c.mkt_prediction_d AS VARCHAR), '') <> coalesce(r.mkt_prediction_d__c, '')) AS differing, count(*) AS matched FROM j c JOIN crm_contact r ON c.sf_contactid = r.id
UNION ALL
SELECT 'mkt_primary_contact' AS attribute, count(*) FILTER (WHERE coalesce(CAST(c.mkt_primary_contact AS VARCHAR), '') <> coalesce(r.mkt_primary_contact__c, '')) AS differing, count(*) AS matched FROM j c JOIN crm_contact r ON c.sf_contactid = r.id
)
SELECT attribute, differing, matched,
       CASE WHEN matched = 0 THEN 0.0 ELSE differing / matched END AS share
FROM d
