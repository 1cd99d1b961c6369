-- Accounts switched off in the warehouse that the replica still marks relevant.
SELECT DISTINCT m.company_id AS salesforceaccountid,
       CAST(m.mkt_website AS VARCHAR) AS mkt_analytics_website,
       CAST(m.mkt_enrichment_id AS VARCHAR) AS mkt_enrichment_id,
       CAST(m.mkt_account_parent_vert AS VARCHAR) AS mkt_account_parent_vert,
       CAST(m.mkt_account_vert AS VARCHAR) AS mkt_account_vert,
       CAST(m.mkt_relevant AS VARCHAR) AS mkt_relevant,
       CAST(m.mkt_segmentation_1 AS VARCHAR) AS mkt_segmentation_1,
       CAST(m.mkt_segmentation_2 AS VARCHAR) AS mkt_segmentation_2,
       CAST(m.mkt_segmentation_3 AS VARCHAR) AS mkt_segmentation_3,
       CAST(m.mkt_segmentation_4 AS VARCHAR) AS mkt_segmentation_4,
       CAST(m.mkt_prediction_1 AS VARCHAR) AS mkt_prediction_1,
       CAST(m.mkt_prediction_2 AS VARCHAR) AS mkt_prediction_2,
       CAST(m.mkt_prediction_3 AS VARCHAR) AS mkt_prediction_3,
       CAST(m.mkt_prediction_4 AS VARCHAR) AS mkt_prediction_4,
       CAST(m.mkt_csat AS VARCHAR) AS mkt_csat,
       CAST(m.mkt_nps AS VARCHAR) AS mkt_nps
FROM company_matrix m
JOIN crm_account a ON m.company_id = a.id
WHERE m.mkt_relevant = '0' AND coalesce(a.mkt_relevant__c, '0') = '1'
