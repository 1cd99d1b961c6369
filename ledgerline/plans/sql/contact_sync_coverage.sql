-- First applicable outcome of every contact id of the warehouse or the CRM.
WITH m AS (
  SELECT sf_contactid AS contactid, bool_or(c.company_id IS NOT NULL) AS matched,
         coalesce(bool_or(c.mkt_relevant IN ('1', '0')), false) AS flagged
  FROM contact_matrix LEFT JOIN company_matrix c ON sf_contact_account_id = c.company_id
  GROUP BY 1
), d AS (
  SELECT DISTINCT sf_contactid AS contactid
  FROM contact_matrix JOIN company_matrix ON sf_contact_account_id = company_id
       JOIN crm_contact r ON sf_contactid = r.id
  WHERE mkt_relevant IN ('1', '0') AND (
    coalesce(mkt_email, '') <> coalesce(mkt_email__c, '')
    OR coalesce(mkt_title, '') <> coalesce(mkt_title__c, '')
    OR coalesce(mkt_title_hierarchy, '') <> coalesce(mkt_title_hierarchy__c, '')
    OR coalesce(mkt_management_hierarchy, '') <> coalesce(mkt_management_hierarchy__c, '')
    OR coalesce(mkt_job_function, '') <> coalesce(mkt_job_function__c, '')
    OR coalesce(mkt_department, '') <> coalesce(mkt_department__c, '')
    OR coalesce(mkt_decision_type, '') <> coalesce(mkt_decision_type__c, '')
    OR coalesce(contact_matrix.mkt_enrichment_id::VARCHAR, '') <> coalesce(mkt_enrichment_id__c, '')
    OR coalesce(mkt_segmentation_a, '') <> coalesce(mkt_segmentation_a__c, '')
    OR coalesce(mkt_segmentation_b, '') <> coalesce(mkt_segmentation_b__c, '')
    OR coalesce(mkt_segmentation_c, '') <> coalesce(mkt_segmentation_c__c, '')
    OR coalesce(mkt_segmentation_d, '') <> coalesce(mkt_segmentation_d__c, '')
    OR coalesce(mkt_prediction_a, '') <> coalesce(mkt_prediction_a__c, '')
    OR coalesce(mkt_prediction_b, '') <> coalesce(mkt_prediction_b__c, '')
    OR coalesce(mkt_prediction_c, '') <> coalesce(mkt_prediction_c__c, '')
    OR coalesce(mkt_prediction_d, '') <> coalesce(mkt_prediction_d__c, '')
    OR coalesce(mkt_primary_contact::VARCHAR, '') <> coalesce(mkt_primary_contact__c, ''))
)
SELECT contactid, CASE WHEN matched IS NULL THEN 'crm_only' WHEN r.id IS NULL THEN 'not_in_crm'
         WHEN NOT matched THEN 'no_account' WHEN NOT flagged THEN 'other_flag'
         WHEN contactid IN (SELECT contactid FROM d) THEN 'changed' ELSE 'in_sync' END AS outcome,
       r.isdeleted AS crm_deleted
FROM (SELECT contactid FROM m UNION SELECT id FROM crm_contact)
     LEFT JOIN m USING (contactid) LEFT JOIN crm_contact r ON r.id = contactid
