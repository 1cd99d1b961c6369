-- Matched relevant accounts that differ, per mapped attribute.
WITH j AS (SELECT * FROM company_matrix WHERE mkt_relevant = '1')
SELECT 'mkt_website' AS attribute, count(*) FILTER (WHERE coalesce(CAST(m.mkt_website AS VARCHAR), '') <> coalesce(a.mkt_analytics_website__c, '')) AS differing, count(*) AS matched FROM j m JOIN crm_account a ON m.company_id = a.id
UNION ALL
SELECT 'mkt_enrichment_id' AS attribute, count(*) FILTER (WHERE coalesce(CAST(m.mkt_enrichment_id AS VARCHAR), '') <> coalesce(a.mkt_enrichment_id__c, '')) AS differing, count(*) AS matched FROM j m JOIN crm_account a ON m.company_id = a.id
UNION ALL
SELECT 'mkt_account_parent_vert' AS attribute, count(*) FILTER (WHERE coalesce(CAST(m.mkt_account_parent_vert AS VARCHAR), '') <> coalesce(a.mkt_account_parent_vert__c, '')) AS differing, count(*) AS matched FROM j m JOIN crm_account a ON m.company_id = a.id
UNION ALL
SELECT 'mkt_account_vert' AS attribute, count(*) FILTER (WHERE coalesce(CAST(m.mkt_account_vert AS VARCHAR), '') <> coalesce(a.mkt_account_vert__c, '')) AS differing, count(*) AS matched FROM j m JOIN crm_account a ON m.company_id = a.id
UNION ALL
SELECT 'mkt_relevant' AS attribute, count(*) FILTER (WHERE coalesce(CAST(m.mkt_relevant AS VARCHAR), '') <> coalesce(a.mkt_relevant__c, '')) AS differing, count(*) AS matched FROM j m JOIN crm_account a ON m.company_id = a.id
UNION ALL
SELECT 'mkt_segmentation_1' AS attribute, count(*) FILTER (WHERE coalesce(CAST(m.mkt_segmentation_1 AS VARCHAR), '') <> coalesce(a.mkt_segmentation_1__c, '')) AS differing, count(*) AS matched FROM j m JOIN crm_account a ON m.company_id = a.id
UNION ALL
SELECT 'mkt_segmentation_2' AS attribute, count(*) FILTER (WHERE coalesce(CAST(m.mkt_segmentation_2 AS VARCHAR), '') <> coalesce(a.mkt_segmentation_2__c, '')) AS differing, count(*) AS matched FROM j m JOIN crm_account a ON m.company_id = a.id
UNION ALL
SELECT 'mkt_segmentation_3' AS attribute, count(*) FILTER (WHERE coalesce(CAST(m.mkt_segmentation_3 AS VARCHAR), '') <> coalesce(a.mkt_segmentation_3__c, '')) AS differing, count(*) AS matched FROM j m JOIN crm_account a ON m.company_id = a.id
UNION ALL
SELECT 'mkt_segmentation_4' AS attribute, count(*) FILTER (WHERE coalesce(CAST(m.mkt_segmentation_4 AS VARCHAR), '') <> coalesce(a.mkt_segmentation_4__c, '')) AS differing, count(*) AS matched FROM j m JOIN crm_account a ON m.company_id = a.id
UNION ALL
SELECT 'mkt_prediction_1' AS attribute, count(*) FILTER (WHERE coalesce(CAST(m.mkt_prediction_1 AS VARCHAR), '') <> coalesce(a.mkt_prediction_1__c, '')) AS differing, count(*) AS matched FROM j m JOIN crm_account a ON m.company_id = a.id
UNION ALL
SELECT 'mkt_prediction_2' AS attribute, count(*) FILTER (WHERE coalesce(CAST(m.mkt_prediction_2 AS VARCHAR), '') <> coalesce(a.mkt_prediction_2__c, '')) AS differing, count(*) AS matched FROM j m JOIN crm_account a ON m.company_id = a.id
UNION ALL
SELECT 'mkt_prediction_3' AS attribute, count(*) FILTER (WHERE coalesce(CAST(m.mkt_prediction_3 AS VARCHAR), '') <> coalesce(a.mkt_prediction_3__c, '')) AS differing, count(*) AS matched FROM j m JOIN crm_account a ON m.company_id = a.id
UNION ALL
SELECT 'mkt_prediction_4' AS attribute, count(*) FILTER (WHERE coalesce(CAST(m.mkt_prediction_4 AS VARCHAR), '') <> coalesce(a.mkt_prediction_4__c, '')) AS differing, count(*) AS matched FROM j m JOIN crm_account a ON m.company_id = a.id
UNION ALL
SELECT 'mkt_csat' AS attribute, count(*) FILTER (WHERE coalesce(CAST(m.mkt_csat AS VARCHAR), '') <> coalesce(a.mkt_csat__c, '')) AS differing, count(*) AS matched FROM j m JOIN crm_account a ON m.company_id = a.id
UNION ALL
SELECT 'mkt_nps' AS attribute, count(*) FILTER (WHERE coalesce(CAST(m.mkt_nps AS VARCHAR), '') <> coalesce(a.mkt_nps__c, '')) AS differing, count(*) AS matched FROM j m JOIN crm_account a ON m.company_id = a.id
